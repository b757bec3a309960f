"""Calendar rules as column expressions.

Chart weeks run Friday to Thursday. A day belongs to the chart week whose
key is the ISO week-year times 100 plus the ISO week of the day plus three
days, so the week is named after the ISO week of its Monday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartledger.config import FISCAL_START_MONTH


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Period keys ---------------------------------------------------------------

def day_key_to_date(key) -> Column:
    """``YYYYMMDD`` integer to a date (null for a key that is no real date)."""
    return F.try_to_date(col(key).cast("string"), "yyyyMMdd")


def date_to_day_key(d) -> Column:
    """Date to its ``YYYYMMDD`` integer key."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def chart_week_of(d) -> Column:
    """Chart week key ``YYYYWW`` of a date."""
    shifted = F.date_add(col(d), 3)
    return (F.extract(F.lit("YEAROFWEEK"), shifted) * 100 + F.weekofyear(shifted)).cast("int")


def iso_week_key(d) -> Column:
    """``YYYYWW`` of a date's ISO year and week."""
    return (F.extract(F.lit("YEAROFWEEK"), col(d)) * 100 + F.weekofyear(col(d))).cast("int")


def iso_monday(week_key) -> Column:
    """Monday of the ISO week named by ``YYYYWW``."""
    k = col(week_key)
    year = (k / 100).cast("int")
    week = k % 100
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_trunc("week", jan4).cast("date"), ((week - 1) * 7).cast("int"))


def week_start(week_key) -> Column:
    """Friday that opens a chart week."""
    return F.date_sub(iso_monday(week_key), 3)


def week_end(week_key) -> Column:
    """Thursday that closes a chart week."""
    return F.date_add(iso_monday(week_key), 3)


def iso_weeks_in_year(year) -> Column:
    """52 or 53: the ISO week of 28 December is the year's last week."""
    return F.weekofyear(F.make_date(col(year), F.lit(12), F.lit(28)))


def is_valid_week_key(week_key) -> Column:
    """``YYYYWW`` names an existing ISO-style week (01 up to 52 or 53)."""
    k = col(week_key)
    year = (k / 100).cast("int")
    week = k % 100
    return (k >= 100001) & (week >= 1) & (week <= iso_weeks_in_year(F.when((year >= 1) & (year <= 9999), year)))


def is_valid_month_key(month_key) -> Column:
    """``YYYYMM`` with a month 01-12."""
    k = col(month_key)
    return (k >= 100001) & (k <= 999912) & (k % 100 >= 1) & (k % 100 <= 12)


def is_valid_day_key(day_key) -> Column:
    """``YYYYMMDD`` that is a real date."""
    k = col(day_key)
    return (k >= 10000101) & (k <= 99991231) & day_key_to_date(k).isNotNull()


def is_valid_period_key(grain: str, key) -> Column:
    """The key names a real period of its grain: ``T`` day, ``W`` chart week, ``M`` month."""
    checks = {"T": is_valid_day_key, "W": is_valid_week_key, "M": is_valid_month_key}
    return checks[grain](key)


# Months --------------------------------------------------------------------

def month_first_day(month_key) -> Column:
    k = col(month_key)
    return F.make_date((k / 100).cast("int"), (k % 100).cast("int"), F.lit(1))


def month_index(month_key) -> Column:
    """Months since year 0, so that month keys can be stepped by arithmetic."""
    k = col(month_key)
    return ((k / 100).cast("int") * 12 + (k % 100) - 1).cast("int")


def month_from_index(idx) -> Column:
    i = col(idx)
    return ((i / 12).cast("int") * 100 + (i % 12) + 1).cast("int")


def year_start(month_key) -> Column:
    """January of the month's year, as ``YYYYMM``."""
    return ((col(month_key) / 100).cast("int") * 100 + 1).cast("int")


def fiscal_start(month_key, start_month: int = FISCAL_START_MONTH) -> Column:
    """First month of the fiscal year holding the month, as ``YYYYMM``.

    Fiscal years start in April, so January to March belong to the year that
    began the previous April.
    """
    k = col(month_key)
    year = (k / 100).cast("int")
    month = k % 100
    return F.when(month >= start_month, year * 100 + start_month).otherwise(
        (year - 1) * 100 + start_month
    ).cast("int")


# Trading days -------------------------------------------------------------

def easter_sunday(year) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian algorithm)."""
    y = col(year)

    def div(a, b):
        return F.floor(a / b)

    a = y % 19
    b = div(y, 100)
    c = y % 100
    d = div(b, 4)
    e = b % 4
    f = div(b + 8, 25)
    g = div(b - f + 1, 3)
    h = (19 * a + b - d - g + 15) % 30
    i = div(c, 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = div(a + 11 * h + 22 * l_, 451)
    month = div(h + l_ - 7 * m + 114, 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


# Fixed public holidays on which German shops are closed, as (month, day).
FIXED_HOLIDAYS = ((1, 1), (5, 1), (10, 3), (12, 25), (12, 26))
# Movable closing days relative to Easter Sunday: Good Friday, Easter Monday,
# Ascension Day, Whit Monday.
EASTER_OFFSETS = (-2, 1, 39, 50)


def closing_reason(d) -> Column:
    """``holiday``, ``sunday`` or null (open) for a date; Saturdays are open."""
    d = col(d)
    fixed = F.lit(False)
    for month, day in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    easter = easter_sunday(F.year(d))
    movable = F.datediff(d, easter).isin(*EASTER_OFFSETS)
    return (
        F.when(fixed | movable, F.lit("holiday"))
        .when(F.dayofweek(d) == 1, F.lit("sunday"))
        .otherwise(F.lit(None).cast("string"))
    )


# Labels --------------------------------------------------------------------

def period_label(grain, key) -> Column:
    """Display label: ``w.YYYY``, ``m.YYYY`` or ``d.MM.YYYY`` (first part unpadded)."""
    g, k = col(grain), col(key)
    day = day_key_to_date(k)
    return (
        F.when(g == "W", F.format_string("%d.%d", k % 100, (k / 100).cast("int")))
        .when(g == "M", F.format_string("%d.%d", k % 100, (k / 100).cast("int")))
        .when(g == "T", F.concat(F.dayofmonth(day).cast("string"), F.lit("."), F.date_format(day, "MM.yyyy")))
    )


def file_token(grain, key) -> Column:
    """File-name token: ``YYKWww`` for weeks, ``YYMmm`` for months, ``YYMMDD`` for days."""
    g, k = col(grain), col(key)
    yy = F.lpad(((k / 100).cast("int") % 100).cast("string"), 2, "0")
    return (
        F.when(g == "W", F.concat(yy, F.lit("KW"), F.lpad((k % 100).cast("string"), 2, "0")))
        .when(g == "M", F.concat(yy, F.lit("M"), F.lpad((k % 100).cast("string"), 2, "0")))
        .when(g == "T", F.substring(k.cast("string"), 3, 6))
    )
