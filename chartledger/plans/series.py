"""Gap-free weekly series per product.

The report weeks are the newest ``n`` chart weeks up to an end week, taken
from the chart-week calendar (``n`` keys reach the driver). Every product
sold in any of those weeks gets one row per week: the product list is
expanded with ``explode`` over the ``n`` week keys (a narrow generator, at
most ``n`` rows per product, never a join of all products with all weeks)
and the week sums are attached with a left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, DE
from chartledger.operators.joins import with_articles
from chartledger.operators.measures import measure, sum_sales, zero
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import Warehouse, clean_facts, read_warehouse


def report_weeks(wh: Warehouse, end_week: int, n: int, country: int = DE) -> list[int]:
    """The ``n`` newest chart weeks of the calendar up to ``end_week``."""
    rows = (
        wh.chart_weeks.where(
            (F.col("country_id") == country) & (F.col("app_id") == APP) & (F.col("period_key") <= end_week)
        )
        .select("period_key")
        .distinct()
        .orderBy(F.desc("period_key"))
        .limit(n)
        .collect()
    )
    return sorted(int(r.period_key) for r in rows)


def dense_series(wh: Warehouse, weeks: list[int]) -> DataFrame:
    """Units and revenue per (market, product, week), zero where nothing sold."""
    if not weeks:
        raise ValueError("no report weeks")
    facts = clean_facts(wh, "W", first=min(weeks), last=max(weeks)).where(F.col("period_key").isin(weeks))
    facts = with_articles(facts, wh.articles, ["product_id"])
    sums = sum_sales(facts, ["country_id", "product_id", "period_key"])
    products = sums.select("country_id", "product_id").distinct()
    spine = products.withColumn("period_key", F.explode(F.array(*[F.lit(w) for w in weeks])))
    s = sums.select(*[F.col(c).alias(f"_s_{c}") for c in sums.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in ("country_id", "product_id", "period_key")]
    out = spine.join(s, cond, "left").withColumnsRenamed({"_s_units": "units", "_s_revenue": "revenue"})
    return out.select(
        "country_id", "product_id", "period_key",
        measure(F.coalesce("units", zero())).alias("units"),
        measure(F.coalesce("revenue", zero())).alias("revenue"),
    )


def dense_weekly_series(spark: SparkSession, location: str, n: int = 12, end_week: int | None = None) -> DataFrame:
    """Weekly series over the newest ``n`` chart weeks (default end: newest week with facts)."""
    wh = read_warehouse(spark, location)
    if end_week is None:
        end_week = int(wh.week_facts.agg(F.max("period_key")).first()[0])
    return dense_series(wh, report_weeks(wh, end_week, n))


SQL = {"dense_weekly_series": sql_file("dense_weekly_series", n=12)}
