"""Jobs over the feed-load log: what is loaded, what is owed, what arrived late.

The load log is a fixed-size table (one row per feed load), so these jobs
are cheap; only ``late_fact_rows`` touches the fact tables, joining them to
a small first-load table on (grain, period, market, feed).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, DE
from chartledger.functions.calendar import closing_reason, date_to_day_key, day_key_to_date, is_valid_day_key
from chartledger.operators import incremental
from chartledger.operators.incremental import loads_of
from chartledger.operators.joins import small
from chartledger.operators.measures import measure
from chartledger.plans.calendars import day_calendar, loaded_span
from chartledger.plans.defaults import previous_month_key, run_date
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse

# Feeds that restate the singles report (every feed) and the albums report.
SINGLES_FEEDS = ("P", "D", "S")
ALBUMS_FEEDS = ("P", "D")


def latest_loaded_periods(spark: SparkSession, location: str) -> DataFrame:
    """Newest loaded period per market, grain and feed, with its load count and time."""
    return incremental.latest_periods(read_warehouse(spark, location).loads)


def catch_up_days(
    spark: SparkSession, location: str, country: int = DE, feed: str = "D", mark: int | None = None, k: int = 5
) -> DataFrame:
    """Days a twice-daily report still owes above the stored ``mark``, oldest first."""
    return incremental.catch_up_days(read_warehouse(spark, location).loads, country, feed, mark, k)


def restated_days(
    spark: SparkSession, location: str, feeds=SINGLES_FEEDS, stored: DataFrame | None = None, k: int = 15
) -> DataFrame:
    """Recent days whose load signature is new or changed against ``stored``."""
    return incremental.restated_days(read_warehouse(spark, location).loads, feeds, stored, k)


def closed_month_check(spark: SparkSession, location: str, run_day: dt.date | None = None) -> DataFrame:
    """Newest loaded month per market and feed, accepted when it is the month before the run date."""
    wh = read_warehouse(spark, location)
    expected = previous_month_key(run_day or run_date(wh))
    latest = loads_of(wh.loads, "M", app=None).groupBy("country_id", "app_id", "feed").agg(
        F.max("period_key").alias("latest")
    )
    return latest.withColumn("accepted", F.col("latest") == F.lit(expected))


def ready_download_days(spark: SparkSession, location: str, country: int = DE) -> DataFrame:
    """Download days whose report may go out.

    A loaded download day is ready when physical data reaches it, or when
    every day between the newest physical day and it is a shop holiday or a
    Sunday. The calendar between the two feeds' newest days is a few rows.
    """
    wh = read_warehouse(spark, location)
    phys = incremental.latest_period(wh.loads, "T", country, ["P"])
    dl_days = loads_of(wh.loads, "T", country, ["D"]).select("period_key").distinct()
    newest_dl = incremental.latest_period(wh.loads, "T", country, ["D"])
    if newest_dl is None:
        return dl_days.select("period_key", F.lit(False).alias("waited")).limit(0)
    if phys is None:
        first_open = None
    elif newest_dl <= phys:
        first_open = None
    else:
        gap = day_calendar(spark, phys, newest_dl).where(F.col("day") > day_key_to_date(F.lit(phys)))
        row = gap.where(closing_reason("day").isNull()).agg(F.min("day").alias("d")).first()
        first_open = None if row is None or row.d is None else int(row.d.strftime("%Y%m%d"))
    x = F.col("period_key")
    if phys is None:
        ready = F.lit(False)
    else:
        ready = (x <= phys) | (F.lit(True) if first_open is None else (x < first_open))
        ready = ready & is_valid_day_key(x)
    return dl_days.where(ready).select(
        "period_key", (F.lit(False) if phys is None else (x > phys)).alias("waited")
    )


def load_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Days of the loaded day span on which a market's feed has no day load.

    The span's days are generated per (market, feed) pair with ``explode``;
    the loaded days are removed with an anti join.
    """
    wh = read_warehouse(spark, location)
    lo, hi = loaded_span(wh, "T")
    pairs = loads_of(wh.loads, "T", app=None).select("country_id", "feed").distinct()
    expected = pairs.select(
        "country_id",
        "feed",
        F.explode(F.sequence(day_key_to_date(F.lit(lo)), day_key_to_date(F.lit(hi)))).alias("_day"),
    ).select("country_id", "feed", date_to_day_key("_day").alias("period_key"))
    loaded = loads_of(wh.loads, "T", app=APP).select("country_id", "feed", "period_key").distinct()
    return expected.join(loaded, ["country_id", "feed", "period_key"], "left_anti")


def first_loads(loads: DataFrame) -> DataFrame:
    """Earliest load time per (grain, period, market, fact feed).

    Stream loads (feed ``S``) deliver digital facts, which carry feed ``D``,
    so both load feeds count for ``D`` facts.
    """
    fact_feed = F.when(F.col("feed") == "S", F.lit("D")).otherwise(F.col("feed"))
    return loads.groupBy(
        "grain", "period_key", "country_id", fact_feed.alias("sales_feed")
    ).agg(F.min("loaded_at").alias("first_loaded_at"))


def late_fact_rows(spark: SparkSession, location: str) -> DataFrame:
    """Per period, market and feed: how many sales rows came after the first load.

    The first-load table is bounded by the load log; facts join it on their
    grain, period, market and feed and are summed where they arrived later.
    """
    wh = read_warehouse(spark, location)
    facts = None
    for grain, table in (("T", "day_facts"), ("W", "week_facts")):
        rows = distinct_facts(wh.table(table)).withColumn("grain", F.lit(grain))
        facts = rows if facts is None else facts.unionByName(rows)
    keys = ["grain", "period_key", "country_id", "sales_feed"]
    joined = facts.join(small(first_loads(wh.loads)), keys, "left")
    late = joined.where(F.col("first_loaded_at").isNull() | (F.col("loaded_at") > F.col("first_loaded_at")))
    return late.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("late_rows"),
        measure(F.sum("units")).alias("late_units"),
        measure(F.coalesce(F.sum(F.coalesce("revenue", F.lit(0))), F.lit(0))).alias("late_revenue"),
    )


# Reference SQL (DuckDB) ----------------------------------------------------

SQL = {
    "latest_loaded_periods": sql_file("latest_loaded_periods"),
    "catch_up_days": sql_file("catch_up_days", country=DE, feed="D", k=5),
    "restated_days": sql_file("restated_days", feeds="'P', 'D', 'S'", k=15),
    "load_gaps": sql_file("load_gaps"),
    "late_fact_rows": sql_file("late_fact_rows"),
    "ready_download_days": sql_file("ready_download_days", country=DE),
    "closed_month_check": sql_file("closed_month_check"),
}
