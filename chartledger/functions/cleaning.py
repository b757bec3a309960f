"""Catalogue and chart cleaning rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartledger.config import CHART_TYPES, RELEASE_SENTINELS, UNKNOWN_RELEASE


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty strings stand for a missing value."""
    c = col(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def missing_or(c, default: str) -> Column:
    """``c`` unless it is null or empty, else ``default``."""
    return F.coalesce(blank_to_null(c), F.lit(default))


# Release dates -------------------------------------------------------------

def release_date(raw) -> Column:
    """Parse a raw ``YYYYMMDD`` release date.

    The sentinels ``00000000``, ``0`` and ``1`` mean an unknown release and
    give 1980-01-01; any other value that is not a real date gives null.
    """
    raw = col(raw)
    return F.when(raw.isin(*RELEASE_SENTINELS), F.lit(UNKNOWN_RELEASE).cast("date")).otherwise(
        F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))
    )


def release_date_text(raw) -> Column:
    """The parsed release date shown as ``dd.MM.yyyy`` (null when invalid)."""
    return F.date_format(release_date(raw), "dd.MM.yyyy")


def release_date_sliced(raw) -> Column:
    """Rearrange ``YYYYMMDD`` as ``DD.MM.YYYY`` without checking it.

    Null or empty raw values give ``unknown``.
    """
    raw = col(raw)
    sliced = F.concat(
        F.substring(raw, 7, 2), F.lit("."), F.substring(raw, 5, 2), F.lit("."), F.substring(raw, 1, 4)
    )
    return F.when(raw.isNull() | (raw == ""), F.lit("unknown")).otherwise(sliced)


def release_date_trimmed(raw) -> Column:
    """The raw release date without leading or trailing blanks."""
    return F.trim(col(raw))


# Codes ---------------------------------------------------------------------

def format_code_4(c) -> Column:
    """Trim a format code and left-pad codes of 1-3 characters with 0 to 4."""
    t = F.trim(col(c))
    return F.when((F.length(t) >= 1) & (F.length(t) <= 3), F.lpad(t, 4, "0")).otherwise(t)


def genre_code_short(c) -> Column:
    """Trimmed genre code; five-character codes keep their last three."""
    t = F.trim(col(c))
    return F.when(F.length(t) == 5, F.substring(t, 3, 3)).otherwise(t)


def genre_code_or_zero(c) -> Column:
    """Last three characters of a five-character genre code, otherwise ``0``."""
    t = F.trim(col(c))
    return F.when(F.length(t) == 5, F.substring(t, 3, 3)).otherwise(F.lit("0"))


# Text ----------------------------------------------------------------------

def to_latin1(c) -> Column:
    """Replace every character outside Latin-1 (above U+00FF) by ``?``."""
    return F.regexp_replace(col(c), r"[^\x{0000}-\x{00FF}]", "?")


def field_safe(c) -> Column:
    """Make text safe inside a quoted semicolon field.

    ``;`` becomes `` /``, tabs and line breaks become one space each, and
    double quotes are doubled.
    """
    c = col(c)
    c = F.regexp_replace(c, ";", " /")
    c = F.regexp_replace(c, "[\t\r\n]", " ")
    return F.regexp_replace(c, '"', '""')


def single_line(c) -> Column:
    """Tabs and line breaks become spaces (for tab-separated files)."""
    return F.regexp_replace(col(c), "[\t\r\n]", " ")


# Chart entries ------------------------------------------------------------

def chart_position(c) -> Column:
    """A stored chart position read as an integer; null if it is no number."""
    return F.trim(col(c)).try_cast("int")


def sales_key(code) -> Column:
    """Title key used to join chart entries to sales: every ``A`` removed."""
    return F.replace(col(code), F.lit("A"), F.lit(""))


def catalog_key(code, chart_id) -> Column:
    """Title key used to join chart entries to the catalogue.

    The singles chart (101) appends a letter to the archive number, so its
    last character is dropped; other charts use the code unchanged.
    """
    code = col(code)
    return F.when(col(chart_id) == 101, F.substring(code, F.lit(1), F.length(code) - 1)).otherwise(code)


def chart_type(chart_id) -> Column:
    """Type label of a chart module (SG, LP, CP, MV), else the id as text."""
    c = col(chart_id)
    expr = c.cast("string")
    for cid, label in sorted(CHART_TYPES.items(), reverse=True):
        expr = F.when(c == cid, F.lit(label)).otherwise(expr)
    return expr


def entry_label(label, alt_label) -> Column:
    """The entry's label, falling back to its alternate label."""
    return F.coalesce(blank_to_null(label), col(alt_label))


# Money ---------------------------------------------------------------------

def average_price(revenue, units) -> Column:
    """Revenue per unit on unrounded sums; 0 when there are no units.

    Both sums are brought to decimal(18,4) first so that Spark keeps 20
    decimals in the quotient before the final rounding to 4.
    """
    r = col(revenue).cast("decimal(18,4)")
    u = col(units).cast("decimal(18,4)")
    return F.when(u == 0, F.lit(0)).otherwise(r / u).cast("decimal(18,4)")
