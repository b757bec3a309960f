"""Weekly growth over the year before, on a like-for-like base of retailers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import ALL_CHANNELS
from chartledger.operators.market import market_sales
from chartledger.operators.measures import conditional_sum, measure
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import read_warehouse

MARKET = ["period_key", "country_id", "channel_id"]


def like_for_like_growth(spark: SparkSession, location: str) -> DataFrame:
    """How much did each market and channel grow, counting only retailers that reported in both years?

    Every retailer's week is used twice, as itself and as the year before of
    the week 100 keys later, so no join of the two years is needed.
    """
    weeks = market_sales(read_warehouse(spark, location), "W", ALL_CHANNELS).groupBy(*MARKET, "retailer_id").agg(
        measure(F.sum("units")).alias("units"), measure(F.sum("revenue")).alias("revenue")
    )
    now = weeks.select(*MARKET, "retailer_id", F.lit(True).alias("now"), "units", "revenue")
    last = now.withColumn("period_key", F.col("period_key") + 100).withColumn("now", F.lit(False))
    own = ["units", "revenue"]
    pairs = now.union(last).groupBy(*MARKET, "retailer_id").agg(
        (F.count(F.lit(1)) == 2).alias("both"), *(conditional_sum(c, F.col("now")).alias(c) for c in own), *(conditional_sum(c, ~F.col("now")).alias(f"last_{c}") for c in own)
    )
    sums = pairs.groupBy(*MARKET).agg(
        F.count_if("both").alias("retailers"),
        *(measure(conditional_sum(c, F.col("both"))).alias(c) for c in ("units", "last_units", "revenue", "last_revenue")),
        measure(F.sum("units")).alias("all_units"), measure(F.sum("last_units")).alias("all_last_units"),
    )

    def growth(value: str, before: str) -> F.Column:
        base = F.col(before).cast("double")
        return F.when(base > 0, F.try_divide(F.col(value).cast("double"), base) - 1).alias(f"{value}_growth")

    return sums.where("retailers > 0").select("*", growth("units", "last_units"), growth("revenue", "last_revenue"), growth("all_units", "all_last_units"))


SQL = {"like_for_like_growth": sql_file("like_for_like_growth")}
