"""Calendar tables: chart weeks, months, German trading days, period labels.

Every table is generated from the span of the load log, so it covers exactly
the periods the warehouse holds. The generators are ``sequence`` plus
``explode`` over a single bounds row; the tables are a few rows per day of
the span and stay small whatever the size of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import APP, DE
from chartledger.functions.calendar import (
    chart_week_of,
    closing_reason,
    day_key_to_date,
    file_token,
    fiscal_start,
    is_valid_day_key,
    is_valid_month_key,
    month_first_day,
    month_from_index,
    month_index,
    period_label,
    week_end,
    week_start,
    year_start,
)
from chartledger.operators.incremental import loads_of
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import Warehouse, read_warehouse


class EmptySpan(ValueError):
    """The load log holds no period of the grain that bounds a calendar."""


def loaded_span(wh: Warehouse, grain: str) -> tuple[int, int]:
    """Smallest and greatest valid period key of a grain in the load log.

    Keys that are no real period of the grain (a week key filed as a day,
    say) are ignored. Two scalars reach the driver.
    """
    valid = is_valid_day_key("period_key") if grain == "T" else is_valid_month_key("period_key")
    row = loads_of(wh.loads, grain, app=None).where(valid).agg(
        F.min("period_key").alias("lo"), F.max("period_key").alias("hi")
    ).first()
    if row is None or row.lo is None:
        raise EmptySpan(f"no valid period of grain {grain} in the load log")
    return int(row.lo), int(row.hi)


def _bounds(spark: SparkSession, first, last, schema: str) -> DataFrame:
    return spark.createDataFrame([(first, last)], schema)


def day_calendar(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """One row per day between two day keys (inclusive): column ``day``."""
    b = _bounds(spark, first_day, last_day, "lo int, hi int")
    return b.select(F.explode(F.sequence(day_key_to_date("lo"), day_key_to_date("hi"))).alias("day"))


def chart_weeks_between(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """Chart weeks (Friday to Thursday) overlapping a span of days.

    The Fridays are stepped seven days at a time from the Friday that opens
    the first day's week; each Friday's week key is the ISO week of the
    Monday after it.
    """
    b = _bounds(spark, first_day, last_day, "lo int, hi int")
    first_friday = week_start(chart_week_of(day_key_to_date("lo")))
    fridays = b.select(
        F.explode(F.sequence(first_friday, day_key_to_date("hi"), F.expr("interval 7 days"))).alias("start_date")
    )
    weeks = fridays.withColumn("period_key", chart_week_of("start_date"))
    return weeks.select("period_key", "start_date", week_end("period_key").alias("end_date"))


def months_between(spark: SparkSession, first_month: int, last_month: int) -> DataFrame:
    """One row per month key between two month keys, with bounds and year starts."""
    b = _bounds(spark, first_month, last_month, "lo int, hi int")
    months = b.select(F.explode(F.sequence(month_index("lo"), month_index("hi"))).alias("_i"))
    months = months.select(month_from_index("_i").alias("period_key"))
    return months.select(
        "period_key",
        month_first_day("period_key").alias("first_day"),
        F.last_day(month_first_day("period_key")).alias("last_day"),
        year_start("period_key").alias("year_start"),
        fiscal_start("period_key").alias("fiscal_start"),
    )


def trading_days(spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
    """German shop trading days: ``open`` and the closing ``reason``."""
    days = day_calendar(spark, first_day, last_day).withColumn("reason", closing_reason("day"))
    return days.select("day", F.col("reason").isNull().alias("open"), "reason")


# Jobs ----------------------------------------------------------------------

def chart_week_calendar(spark: SparkSession, location: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Chart weeks overlapping a span of days (default: the loaded day span)."""
    wh = read_warehouse(spark, location)
    if first is None or last is None:
        lo, hi = loaded_span(wh, "T")
        first, last = first or lo, last or hi
    return chart_weeks_between(spark, first, last)


def month_calendar(spark: SparkSession, location: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Months with bounds, year start and fiscal-year start (default: loaded months)."""
    wh = read_warehouse(spark, location)
    if first is None or last is None:
        lo, hi = loaded_span(wh, "M")
        first, last = first or lo, last or hi
    return months_between(spark, first, last)


def trading_calendar(spark: SparkSession, location: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """German trading days and closing reasons (default: the loaded day span)."""
    wh = read_warehouse(spark, location)
    if first is None or last is None:
        lo, hi = loaded_span(wh, "T")
        first, last = first or lo, last or hi
    return trading_days(spark, first, last)


def period_labels(spark: SparkSession, location: str) -> DataFrame:
    """Display label and file-name token of every (grain, period) in the load log."""
    wh = read_warehouse(spark, location)
    periods = wh.loads.select("grain", "period_key").distinct()
    return periods.select(
        "grain",
        "period_key",
        period_label("grain", "period_key").alias("label"),
        file_token("grain", "period_key").alias("file_token"),
    )


def period_offsets(
    spark: SparkSession, location: str, country: int = DE, feed: str = "D", n: int = 3
) -> DataFrame:
    """Position of each loaded period of a market and feed, with neighbours.

    ``back_n`` is the period ``n`` positions earlier, clamped to the first.
    The window is partitioned by grain over the distinct loaded periods (a
    few hundred rows), not over facts.
    """
    wh = read_warehouse(spark, location)
    periods = (
        wh.loads.where((F.col("country_id") == country) & (F.col("app_id") == APP) & (F.col("feed") == feed))
        .select("grain", "period_key")
        .distinct()
    )
    by_grain = Window.partitionBy("grain").orderBy("period_key")
    whole = Window.partitionBy("grain")
    out = periods.select(
        "grain",
        "period_key",
        F.row_number().over(by_grain).cast("int").alias("pos"),
        F.min("period_key").over(whole).alias("first_key"),
        F.max("period_key").over(whole).alias("last_key"),
        F.lag("period_key", 1).over(by_grain).alias("prev_key"),
        F.lead("period_key", 1).over(by_grain).alias("next_key"),
        F.lag("period_key", n).over(by_grain).alias("_back"),
    )
    return out.withColumn("back_n", F.coalesce("_back", "first_key")).drop("_back")


# Reference SQL (DuckDB) ----------------------------------------------------

SQL = {
    "chart_week_calendar": sql_file("chart_week_calendar"),
    "month_calendar": sql_file("month_calendar"),
    "trading_calendar": sql_file("trading_calendar"),
    "period_labels": sql_file("period_labels"),
    "period_offsets": sql_file("period_offsets", country=DE, feed="D", n=3),
}
