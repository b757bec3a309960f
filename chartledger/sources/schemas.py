"""Declared schemas of the warehouse tables.

Each table is read against its schema; a missing or mistyped column stops
the job instead of flowing silently into a report.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURE = DecimalType(18, 4)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ARTICLES = _schema(
    ("country_id", IntegerType()),
    ("app_id", IntegerType()),
    ("article_id", StringType()),
    ("product_id", StringType()),
    ("main_product_id", StringType()),
    ("work_id", StringType()),
    ("archive_no", StringType()),
    ("is_product_header", IntegerType()),
    ("is_work_header", IntegerType()),
    ("feed", StringType()),
    ("run", StringType()),
    ("carrier", StringType()),
    ("source", StringType()),
    ("is_non_music", IntegerType()),
    ("main_format", StringType()),
    ("is_compilation", IntegerType()),
    ("media", StringType()),
    ("format_id", StringType()),
    ("format_code", StringType()),
    ("format", StringType()),
    ("genre_group", IntegerType()),
    ("genre_code", StringType()),
    ("genre", StringType()),
    ("ean", StringType()),
    ("isrc", StringType()),
    ("alt_article_no", StringType()),
    ("title", StringType()),
    ("artist", StringType()),
    ("label", StringType()),
    ("firm_code", IntegerType()),
    ("display_code", StringType()),
    ("distributor", StringType()),
    ("distributor_short", StringType()),
    ("release_date_raw", StringType()),
)

RETAILERS = _schema(
    ("country_id", IntegerType()),
    ("app_id", IntegerType()),
    ("retailer_id", LongType()),
    ("panel_group", IntegerType()),
    ("region_id", IntegerType()),
    ("region_name", StringType()),
)

FACTS = _schema(
    ("period_key", IntegerType()),
    ("country_id", IntegerType()),
    ("app_id", IntegerType()),
    ("retailer_id", LongType()),
    ("article_id", StringType()),
    ("sales_feed", StringType()),
    ("channel_id", IntegerType()),
    ("units", MEASURE),
    ("revenue", MEASURE),
    ("units_abs", MEASURE),
    ("revenue_abs", MEASURE),
    ("loaded_at", TimestampType()),
)

LOADS = _schema(
    ("period_key", IntegerType()),
    ("grain", StringType()),
    ("feed", StringType()),
    ("country_id", IntegerType()),
    ("app_id", IntegerType()),
    ("loaded_at", TimestampType()),
)

CHART_WEEKS = _schema(
    ("period_key", IntegerType()),
    ("country_id", IntegerType()),
    ("app_id", IntegerType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

CHART_EDITIONS = _schema(
    ("edition_id", LongType()),
    ("chart_id", IntegerType()),
    ("country", StringType()),
    ("kind", StringType()),
    ("grain", StringType()),
    ("year", IntegerType()),
    ("week", IntegerType()),
    ("period_label", StringType()),
    ("released_at", TimestampType()),
)

CHART_ENTRIES = _schema(
    ("edition_id", LongType()),
    ("chart_id", IntegerType()),
    ("period_label", StringType()),
    ("position", StringType()),
    ("code", StringType()),
    ("title", StringType()),
    ("artist", StringType()),
    ("label", StringType()),
    ("alt_label", StringType()),
)

OWNERSHIP = _schema(
    ("recipient", StringType()),
    ("key_kind", StringType()),
    ("code", StringType()),
)

BLOCKED_ARTICLES = _schema(("article_id", StringType()))

TABLES = {
    "articles": ARTICLES,
    "retailers": RETAILERS,
    "day_facts": FACTS,
    "week_facts": FACTS,
    "month_facts": FACTS,
    "loads": LOADS,
    "chart_weeks": CHART_WEEKS,
    "chart_editions": CHART_EDITIONS,
    "chart_entries": CHART_ENTRIES,
    "ownership": OWNERSHIP,
    "blocked_articles": BLOCKED_ARTICLES,
}

# Fact table of each grain: T day, W chart week, M month.
FACT_TABLES = {"T": "day_facts", "W": "week_facts", "M": "month_facts"}
