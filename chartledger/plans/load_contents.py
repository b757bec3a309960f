"""What each feed load brought, and sales that arrived after the last one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import APP, FREE_STREAM, PREMIUM_STREAM
from chartledger.operators.joins import small
from chartledger.operators.measures import measure
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse, scan_sales

PERIOD = ["grain", "period_key", "country_id", "feed"]


def load_contents(spark: SparkSession, location: str) -> DataFrame:
    """How many rows, units and revenue did each load event bring?

    A fact belongs to the earliest load of its period and feed that is not
    before its own arrival. The load log has few rows per period, so these
    travel with the period as a sorted list, and every fact looks its load up
    in it: facts are neither sorted by time nor gathered by period.
    """
    wh = read_warehouse(spark, location)
    number = F.row_number().over(Window.partitionBy(*PERIOD).orderBy("loaded_at"))
    loads = wh.loads.where(F.col("app_id") == APP).select(*PERIOD, "loaded_at").distinct().withColumn("load_no", number)
    times = loads.groupBy(*PERIOD).agg(F.array_sort(F.collect_list("loaded_at")).alias("times"))
    stream = F.col("channel_id").isin(PREMIUM_STREAM, FREE_STREAM)
    facts = reduce(DataFrame.unionByName, (distinct_facts(scan_sales(wh, grain)).withColumn("grain", F.lit(grain)) for grain in "TWM"))
    facts = facts.withColumn("feed", F.when(stream, "S").otherwise(F.col("sales_feed"))).withColumnRenamed("loaded_at", "arrived")
    found = F.filter("times", lambda t: t >= F.col("arrived"))
    brought = (
        facts.join(small(times), PERIOD, "left").withColumn("loaded_at", F.try_element_at(found, F.lit(1)))
        .groupBy(*PERIOD, "loaded_at")
        .agg(F.count(F.lit(1)).alias("n_rows"), measure(F.sum("units")).alias("units"), measure(F.sum("revenue")).alias("revenue"))
    )
    event = [F.col(f"b.{c}") == F.col(f"l.{c}") for c in (*PERIOD, "loaded_at")]
    by_load = loads.alias("l").join(brought.alias("b"), event, "left").select("l.*", "n_rows", "units", "revenue")
    after = brought.where("loaded_at is null").withColumn("load_no", F.lit(None).cast("int"))
    return by_load.unionByName(after).fillna(0, ["n_rows", "units", "revenue"]).select(*PERIOD, "loaded_at", "load_no", "n_rows", "units", "revenue")


SQL = {"load_contents": sql_file("load_contents")}
