"""Distributor totals from which no competitor's revenue can be worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import APP, AT, DOWNLOAD
from chartledger.operators.filters import catalog_filter
from chartledger.operators.joins import with_articles, with_retailers
from chartledger.operators.measures import measure
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse, scan_sales, with_revenue_zero

WEEK = ["recipient", "period_key"]


def safe_totals(cells: DataFrame, recipients: DataFrame) -> DataFrame:
    """Totals of ``cells`` (period_key, distributor, code, revenue) as each recipient (recipient, codes) may see them.

    A total with a single competitor in it gives that one away, so it is
    hidden. If all hidden totals of a week belong to one competitor, the week's
    total minus the visible ones would still do; then one more total is hidden,
    or the week's where there is none.
    """
    own = F.array_contains("codes", F.col("code"))
    rival = ~F.coalesce(own, F.lit(False)) & (F.col("revenue") != 0)
    by_distributor = cells.join(F.broadcast(recipients)).groupBy(*WEEK, "distributor").agg(
        F.coalesce(F.sum(F.when(own, F.col("revenue"))), F.lit(0)).alias("own_revenue"), F.sum("revenue").alias("total"),
        F.count_if(rival).alias("rivals"), F.max(F.when(rival, F.struct("code"))).alias("rival"),
    )
    alone, several = F.col("rivals") == 1, F.col("rivals") > 1
    week = Window.partitionBy(*WEEK)
    given_away = F.when(alone, F.col("rival"))
    place = F.struct("total", F.col("distributor").isNull(), "distributor")
    seen = (
        by_distributor.withColumn("one", (F.count(given_away).over(week) > 0) & F.min(given_away).over(week).eqNullSafe(F.max(given_away).over(week)))
        .withColumn("cover", F.min(F.when(several, place)).over(week))
        .withColumn("hidden", alone | (F.col("one") & several & F.coalesce(place.eqNullSafe(F.col("cover")), F.lit(False))))
    )
    rows = seen.select(*WEEK, F.lit(1).alias("level"), "distributor", measure("own_revenue").alias("own_revenue"), measure(F.when(~F.col("hidden"), F.col("total"))).alias("total_revenue"))
    whole_hidden = F.first("one") & F.first("cover").isNull()
    weeks = seen.groupBy(*WEEK).agg(measure(F.sum("own_revenue")).alias("own_revenue"), measure(F.when(~whole_hidden, F.sum("total"))).alias("total_revenue"))
    return rows.unionByName(weeks.withColumn("level", F.lit(0)).withColumn("distributor", F.lit(None).cast("string")))


def safe_distributor_totals(spark: SparkSession, location: str) -> DataFrame:
    """What may each recipient know of the distributors' weekly Austrian download revenue?"""
    wh = read_warehouse(spark, location)
    articles = wh.articles.where(catalog_filter(AT, APP, feeds=["D"], runs=["DWN"]))
    facts = with_articles(scan_sales(wh, "W", country=AT, channels=[DOWNLOAD]), articles, ["distributor", "display_code"])
    sales = with_revenue_zero(distinct_facts(with_retailers(facts, wh.retailers, [])))
    cells = sales.groupBy("period_key", "distributor", F.col("display_code").alias("code")).agg(F.sum("revenue").alias("revenue"))
    owned = F.when(F.col("key_kind") == "display", F.trim("code"))
    recipients = wh.ownership.groupBy("recipient").agg(F.collect_set(owned).alias("codes"))
    return safe_totals(cells, recipients)


SQL = {"safe_distributor_totals": sql_file("safe_distributor_totals")}
