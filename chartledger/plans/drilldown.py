"""Monthly sales with subtotals, from a market down to a label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import REGION_MERGES
from chartledger.operators.market import market_sales
from chartledger.operators.measures import measure, merge_regions
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import read_warehouse

MARKET = ["period_key", "country_id", "channel_id"]
GROUPS = ["region_id", "distributor", "label"]


def region_distributor_label_totals(spark: SparkSession, location: str) -> DataFrame:
    """What did each region, distributor and label sell in a month, with all subtotals?

    Sales are summed per label and product first; grouping sets then build all
    levels from these sums. ``level`` counts the group columns in use, so a
    group whose name is missing is told from a subtotal.
    """
    sales = market_sales(read_warehouse(spark, location), "M", None, ["distributor", "label", "product_id"], ["region_id"])
    sums = sales.withColumn("region_id", merge_regions("region_id", REGION_MERGES)).groupBy(*MARKET, *GROUPS, "product_id").agg(
        measure(F.sum("units")).alias("units"), measure(F.sum("revenue")).alias("revenue")
    )
    keys = [F.col(c) for c in (*MARKET, *GROUPS)]
    levels = [keys[: len(MARKET) + n] for n in range(len(GROUPS) + 1)]
    used = sum((1 - F.grouping(c) for c in GROUPS), F.lit(0)).cast("int")
    return sums.groupingSets(levels, *keys).agg(
        used.alias("level"), measure(F.sum("units")).alias("units"), measure(F.sum("revenue")).alias("revenue"), F.count_distinct("product_id").alias("products")
    ).select(*MARKET, "level", *GROUPS, "units", "revenue", "products")


SQL = {"region_distributor_label_totals": sql_file("region_distributor_label_totals")}
