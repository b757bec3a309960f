"""Choosing what to compute from the feed-load log.

The load log (``loads``) has one row per feed load; a period loaded again
gets another row. These operators turn it into the periods a report owes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.calendar import is_valid_period_key
from chartledger.operators.joins import small


def loads_of(loads: DataFrame, grain: str, country=None, feeds=None, app: int | None = 12) -> DataFrame:
    cond = F.col("grain") == grain
    if country is not None:
        cond = cond & (F.col("country_id") == country)
    if app is not None:
        cond = cond & (F.col("app_id") == app)
    if feeds is not None:
        cond = cond & F.col("feed").isin(list(feeds))
    return loads.where(cond)


def latest_period(loads: DataFrame, grain: str, country=None, feeds=None) -> int | None:
    """Newest period loaded for a grain, market and feed set (a scalar).

    Keys that name no real period of the grain (a day key filed as a week,
    say) are not periods a report can be run for, and are skipped.
    """
    rows = loads_of(loads, grain, country, feeds).where(is_valid_period_key(grain, F.col("period_key")))
    row = rows.agg(F.max("period_key").alias("p")).first()
    return None if row is None else row.p


def latest_periods(loads: DataFrame) -> DataFrame:
    """Newest period per (country, app, grain, feed), with its load count and time."""
    keys = ["country_id", "app_id", "grain", "feed"]
    newest = loads.groupBy(*keys).agg(F.max("period_key").alias("latest"))
    at_newest = loads.join(newest, keys).where(F.col("period_key") == F.col("latest"))
    return at_newest.groupBy(*keys, "latest").agg(
        F.count(F.lit(1)).alias("n_loads"), F.max("loaded_at").alias("last_loaded_at")
    )


def newest_distinct_periods(loads: DataFrame, k: int) -> DataFrame:
    """The ``k`` greatest distinct period keys of already-filtered loads."""
    return loads.select("period_key").distinct().orderBy(F.desc("period_key")).limit(k)


def catch_up_days(loads: DataFrame, country: int, feed: str, mark: int | None, k: int = 5) -> DataFrame:
    """Days still owed: the newest ``k`` loaded days above the mark, oldest first.

    Without a mark only the newest day is owed.
    """
    days = newest_distinct_periods(loads_of(loads, "T", country, [feed]), k)
    if mark is None:
        days = days.orderBy(F.desc("period_key")).limit(1)
    else:
        days = days.where(F.col("period_key") > mark)
    from chartledger.operators.ranking import number_lines

    return number_lines(days, "period_key", name="seq").select("seq", "period_key")


def day_signatures(loads: DataFrame, feeds, k: int = 15, country: int = 1054) -> DataFrame:
    """Load-row count per day for the newest ``k`` loaded days of the feeds."""
    rows = loads_of(loads, "T", country, feeds)
    days = small(newest_distinct_periods(rows, k))
    return rows.join(days, "period_key", "left_semi").groupBy("period_key").agg(
        F.count(F.lit(1)).alias("load_count")
    )


def restated_days(loads: DataFrame, feeds, stored: DataFrame | None, k: int = 15) -> DataFrame:
    """Days whose load signature is new or changed against ``stored``.

    ``stored`` holds (period_key, load_count) of the last successful run;
    a missing state counts as empty.
    """
    current = day_signatures(loads, feeds, k)
    if stored is None:
        out = current.withColumn("previous_count", F.lit(None).cast("bigint"))
    else:
        prev = stored.select("period_key", F.col("load_count").cast("bigint").alias("previous_count"))
        out = current.join(small(prev), "period_key", "left").where(
            F.col("previous_count").isNull() | (F.col("previous_count") != F.col("load_count"))
        )
    from chartledger.operators.ranking import number_lines

    return number_lines(out, "period_key", name="seq").select(
        "seq", "period_key", F.col("load_count").cast("bigint"), "previous_count"
    )
