"""Retailers whose daily feed looks wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.calendar import date_to_day_key, day_key_to_date
from chartledger.operators.measures import MEASURE_TYPE, measure
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse, scan_sales

SERIES = ["country_id", "retailer_id", "channel_id"]
#: Share of days with sales from which on a day without any is a fault.
REGULAR = 0.9
#: Days with more than so many times the usual units are faults.
TOO_HIGH = 10


def suspect_retailer_days(spark: SparkSession, location: str) -> DataFrame:
    """On which days did a retailer report nothing, or over ten times the usual?

    A day is compared with the same weekdays of the retailer's channel. Their
    day sums form one short list per series, and the days missing from it count
    as 0, so no table of all days is built.
    """
    facts = distinct_facts(scan_sales(read_warehouse(spark, location), "T")).fillna(0, ["units"])
    days = facts.withColumn("day", day_key_to_date("period_key")).where("day is not null").groupBy(*SERIES, "day").agg(measure(F.sum("units")).alias("units")).checkpoint()
    weekday = F.weekday("day").alias("weekday")
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")) if days.take(1) else days.select("day")
    calendar = calendar.groupBy(weekday).agg(F.collect_list("day").alias("days"))
    series = days.groupBy(*SERIES, weekday).agg(F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("sold"), F.count_if(F.col("units") > 0).alias("active"))
    zero = F.lit(0).cast(MEASURE_TYPE)
    judged = series.join(F.broadcast(calendar), "weekday").where(F.col("active") >= REGULAR * F.size("days"))
    judged = judged.withColumn("all", F.transform("days", lambda d: F.struct(F.coalesce(F.try_element_at("sold", d), zero).alias("units"), d.alias("day"))))
    ordered, n = F.array_sort("all.units"), F.size("days")
    middle = lambda k: F.element_at(ordered, F.floor(k).cast("int")).cast("double")
    usual = ((middle((n + 1) / 2) + middle((n + 2) / 2)) / 2).alias("usual")
    rows = judged.select(*SERIES, usual, F.explode("all").alias("one")).select(*SERIES, "usual", "one.*")
    kind = F.when(F.col("units") <= 0, "silent").when(F.col("units") > TOO_HIGH * F.col("usual"), "high").alias("kind")
    return rows.select(date_to_day_key("day").alias("period_key"), *SERIES, kind, "units", "usual").where("kind is not null")


SQL = {"suspect_retailer_days": sql_file("suspect_retailer_days")}
