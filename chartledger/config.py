"""Code values of the sales warehouse.

Operators take these as arguments; the constants here are only the defaults
that the shipped reports use.
"""

# Markets (country_id) and the application id every report reads.
DE = 1054
AT = 1013
CH = 1041
APP = 12

# Sales channels (channel_id).
PHYSICAL = 641
DOWNLOAD = 645
PREMIUM_STREAM = 646
FREE_STREAM = 647
ALL_CHANNELS = (PHYSICAL, DOWNLOAD, PREMIUM_STREAM, FREE_STREAM)

# Feed that loads each channel's data, as recorded in the load log.
CHANNEL_LOAD_FEEDS = {
    PHYSICAL: ("P", "I"),
    DOWNLOAD: ("D",),
    PREMIUM_STREAM: ("S",),
    FREE_STREAM: ("S",),
}

# Retailer panel groups excluded by the download reports (set A) and by the
# chart, cross-channel and regional reports (set B).
PANEL_EXCLUDED_A = (240, 243, 2)
PANEL_EXCLUDED_B = (243, 361, 2)

# Catalogue source whose articles never appear in a report.
EXCLUDED_SOURCE = "MA"

# First period from which German recipients see competitors' money figures.
DISCLOSURE_CUTOVER = {"T": 20110901, "W": 201136, "M": 201109}

# Sales region merged into another before regional sums.
REGION_MERGES = {1097: 1760}

# Chart modules and the type label printed for each.
CHART_TYPES = {101: "SG", 102: "LP", 103: "CP", 104: "MV"}

# Release-date sentinels that stand for an unknown release, shown as 1980-01-01.
RELEASE_SENTINELS = ("00000000", "0", "1")
UNKNOWN_RELEASE = "1980-01-01"

# Fiscal years start in April.
FISCAL_START_MONTH = 4
