"""Best-selling products of rolling spans of weeks.

A span's total is the sum of a few stored blocks of weeks (see
``plans.week_sums``). Products are found with the threshold algorithm: every
block sorts its products into classes by units, each class holding at most
twice the units of the one below. Only the best classes of a span's blocks
name candidates, whose full totals are then looked up. Once the n-th of them
has at least what any other product could reach, the list is complete; spans
where it has not go on with more classes.

A later run with the same folder sums only weeks whose rows changed, so it
counts sales that arrived late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import APP, DOWNLOAD, PHYSICAL
from chartledger.operators.filters import catalog_filter
from chartledger.operators.joins import small
from chartledger.operators.market import market_facts
from chartledger.operators.measures import measure
from chartledger.plans.sqlfiles import sql_file
from chartledger.plans.week_sums import covering_blocks, read_sums, refresh_blocks
from chartledger.session import new_run_dir, shared_dir
from chartledger.sources.warehouse import Warehouse, read_warehouse

SPANS = (4, 13, 26, 52)
TOP = 100
KEYS = {"country_id": "int", "product_id": "string"}
SPAN = ["country_id", "period_key", "weeks"]
#: Class of products without units above 0.
NO_UNITS = -99


def refresh_product_sums(wh: Warehouse, path: str) -> list[int]:
    """Brings the weekly units and revenue per market and product under ``path`` up to date."""
    catalogue = catalog_filter(None, APP, music_only=True) & F.col("product_id").isNotNull()
    facts = market_facts(wh, "W", [PHYSICAL, DOWNLOAD], ["product_id"], catalogue=catalogue)
    calendar = small(wh.chart_weeks.where(F.col("app_id") == APP).select("country_id", "period_key"))
    return refresh_blocks(facts.join(calendar, ["country_id", "period_key"], "left_semi"), path, KEYS)


def span_blocks(wh: Warehouse, sums: DataFrame, spans=SPANS) -> DataFrame:
    """(country_id, period_key, weeks, level, block): the blocks of every span that ends in a week with sales.

    One row per week of the calendar goes through the driver.
    """
    weeks: dict[int, list[int]] = {}
    for r in wh.chart_weeks.where(F.col("app_id") == APP).select("country_id", "period_key").distinct().orderBy("period_key").collect():
        weeks.setdefault(r.country_id, []).append(r.period_key)
    sold = sums.where("level = 0").select("country_id", "block").distinct().collect()
    rows = [
        (r.country_id, r.block, n, level, block)
        for r in sold for n in spans for at in [weeks[r.country_id].index(r.block)] if at + 1 >= n
        for level, block in covering_blocks(weeks[r.country_id][at + 1 - n], r.block)
    ]
    return wh.spark.createDataFrame(rows, "country_id int, period_key int, weeks int, level int, block int")


def units_class(units: str = "units") -> F.Column:
    """The power of two at or below the units."""
    return F.when(F.col(units) > 0, F.floor(F.log2(F.col(units).cast("double") * (1 + 1e-12)))).otherwise(NO_UNITS).cast("int")


def top_of_spans(sums: DataFrame, blocks: DataFrame, n: int = TOP, depth: int | None = None) -> DataFrame:
    """The ``n`` products with most units of every span in ``blocks``, ties by product id.

    ``depth`` is how many products of each block are candidates at first.
    """
    place = ["country_id", "level", "block"]
    shared_dir(sums.sparkSession)
    sums = sums.withColumn("class", units_class())
    sizes = sums.groupBy(*place, "class").count().checkpoint()
    from_top = Window.partitionBy(*place).orderBy(F.desc("class"))
    reached = sizes.withColumn("above", F.sum("count").over(from_top))
    open_, done, depth = blocks, None, depth or 2 * n
    while True:
        # The lowest class that is read of each block; null if all of them are.
        cuts = reached.groupBy(*place).agg(F.max(F.when(F.col("above") >= depth, F.col("class"))).alias("cut"))
        cuts = small(cuts.withColumn("cut", F.when(F.col("cut") > NO_UNITS, F.col("cut"))).checkpoint())
        asked = open_.join(cuts, place)
        rest = F.sum(F.coalesce(F.pow(F.lit(2.0), F.col("cut")), F.lit(0.0))).alias("rest")
        limits = asked.groupBy(*SPAN).agg(rest, F.count("cut").alias("unread"))
        heads = sums.join(small(open_.select(*place).distinct()), place, "left_semi").join(cuts, place).where(F.col("cut").isNull() | (F.col("class") >= F.col("cut")))
        named = sums.join(heads.select("country_id", "product_id").distinct(), ["country_id", "product_id"], "left_semi")
        totals = named.join(small(open_), place).groupBy(*SPAN, "product_id").agg(measure(F.sum("units")).alias("units"), measure(F.sum("revenue")).alias("revenue"))
        order = Window.partitionBy(*SPAN).orderBy(F.desc("units"), "product_id")
        best = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
        last = best.where(F.col("rank") == n).select(*SPAN, F.col("units").alias("last"))
        complete = F.coalesce((F.col("unread") == 0) | (F.col("last") >= F.col("rest")), F.lit(False)).alias("complete")
        state = limits.join(last, SPAN, "left").select(*SPAN, complete).checkpoint()
        ready = best.join(small(state.where("complete")), SPAN, "left_semi").checkpoint()
        done = done.union(ready) if done else ready
        left = state.where("not complete")
        if not left.take(1):
            return done
        open_, depth = open_.join(small(left), SPAN, "left_semi").checkpoint(), depth * 8


def rolling_bestsellers(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Which products sold best in the last 4, 13, 26 and 52 weeks, seen from every week?

    ``path`` is a folder for the sums, kept for later runs.
    """
    wh, path = read_warehouse(spark, location), path or new_run_dir(spark, "product-sums")
    refresh_product_sums(wh, path)
    sums = read_sums(spark, path, KEYS).fillna(0, ["units"])
    return top_of_spans(sums, span_blocks(wh, sums)).select(*SPAN, "rank", "product_id", "units", "revenue")


SQL = {"rolling_bestsellers": sql_file("rolling_bestsellers")}
