"""German physical and download sales per work and sales region.

Facts are matched to the catalogue and the retailer panel; a fact counts as
physical when channel, sales feed, article feed and run all say physical,
and as download when they all say download. Sub-region 1097 is merged into
1760 before summing. Both sides are summed in one aggregation with
conditional sums, so each report is one shuffle on (day, work, region)
before the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, DE, DOWNLOAD, PANEL_EXCLUDED_B, PHYSICAL, REGION_MERGES
from chartledger.functions.cleaning import release_date_trimmed
from chartledger.operators.filters import catalog_filter
from chartledger.operators.joins import not_collected, with_articles, with_retailers, work_headers
from chartledger.operators.measures import measure, merge_regions, zero
from chartledger.operators.ranking import rank_rows
from chartledger.plans.load_log import ready_download_days
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import Warehouse, distinct_facts, read_warehouse, scan_sales, with_revenue_zero

REPORT_COLUMNS = [
    "rank", "work_id", "region_id", "region_name", "ean", "title", "artist", "format", "genre", "firm_code",
    "distributor", "label", "release_date", "archive_no", "phys_revenue", "dl_revenue", "phys_units", "dl_units",
]

SIDES = {
    "phys": (PHYSICAL, "P", "DE"),
    "dl": (DOWNLOAD, "D", "DWN"),
}


def region_sales(wh: Warehouse, first: int | None = None, last: int | None = None, country: int = DE) -> DataFrame:
    """Per (day, work, merged region): physical and download units and revenue."""
    facts = scan_sales(wh, "T", country=country, first=first, last=last, channels=[PHYSICAL, DOWNLOAD])
    articles = wh.articles.where(catalog_filter(country, APP, music_only=True, matched=True))
    if first is not None:  # the facts of a few days are cheap to shuffle
        articles = not_collected(articles)
    facts = with_articles(facts, articles, ["work_id", "feed", "run"])
    panel = wh.retailers.where(F.col("panel_group").isNotNull() & ~F.col("panel_group").isin(list(PANEL_EXCLUDED_B)))
    facts = with_retailers(facts, panel, ["region_id"])
    side_of = None
    for side, (channel, feed, run) in SIDES.items():
        cond = (F.col("channel_id") == channel) & (F.col("sales_feed") == feed) & (F.col("feed") == feed) & (
            F.col("run") == run
        )
        side_of = F.when(cond, F.lit(side)) if side_of is None else side_of.when(cond, F.lit(side))
    facts = facts.withColumn("_side", side_of).where(F.col("_side").isNotNull())
    facts = with_revenue_zero(distinct_facts(facts))
    facts = facts.withColumn("region_id", merge_regions("region_id", REGION_MERGES))
    aggs = []
    for side in SIDES:
        for v in ("units", "revenue"):
            aggs.append(
                measure(F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(v))), zero())).alias(f"{side}_{v}")
            )
    return facts.groupBy("period_key", "work_id", "region_id").agg(*aggs)


def region_names(wh: Warehouse, country: int = DE) -> DataFrame:
    """Name of each region: the smallest name among the market's retailers filed under it."""
    return (
        wh.retailers.where(F.col("country_id") == country)
        .groupBy("region_id")
        .agg(F.min("region_name").alias("region_name"))
    )


def regional_split(wh: Warehouse, day: int, country: int = DE) -> DataFrame:
    """The regional report of one day, ranked over all work-region pairs by combined revenue."""
    return regional_split_days(wh, [day], country).drop("period_key")


def regional_split_days(wh: Warehouse, days, country: int = DE) -> DataFrame:
    """The regional reports of several days in one job; each day ranks alone."""
    days = sorted({int(d) for d in days})
    sums = region_sales(wh, days[0], days[-1], country).where(F.col("period_key").isin(days))
    sums = sums.withColumn("_revenue", F.col("phys_revenue") + F.col("dl_revenue"))
    ranked = rank_rows(
        sums,
        [F.col("_revenue").desc(), F.col("work_id").asc_nulls_last(), F.col("region_id").asc_nulls_last()],
        by=["period_key"],
    )
    headers = work_headers(
        wh.articles.where((F.col("country_id") == country) & (F.col("app_id") == APP)),
        columns=["ean", "title", "artist", "format", "genre", "firm_code", "distributor", "label",
                 "release_date_raw", "archive_no"],
    ).drop("country_id", "app_id", "article_id")
    out = ranked.join(headers, "work_id", "inner").join(region_names(wh, country), "region_id", "left")
    out = out.withColumn("release_date", release_date_trimmed("release_date_raw"))
    return out.select("period_key", *REPORT_COLUMNS)


def newest_ready_day(spark: SparkSession, location: str) -> int:
    """The newest download day whose regional report may go out."""
    row = ready_download_days(spark, location).agg(F.max("period_key").alias("d")).first()
    if row is None or row.d is None:
        from chartledger.plans.defaults import PeriodNotReady

        raise PeriodNotReady("no download day is ready")
    return int(row.d)


def regional_split_daily(spark: SparkSession, location: str, day: int | None = None) -> DataFrame:
    """Daily German sales per work and region (default: the newest ready download day)."""
    wh = read_warehouse(spark, location)
    return regional_split(wh, day or newest_ready_day(spark, location))


def region_sales_all_days(spark: SparkSession, location: str) -> DataFrame:
    """Physical and download sales per German work and region for every day."""
    return region_sales(read_warehouse(spark, location))


# Reference SQL (DuckDB) ----------------------------------------------------

SQL = {
    "regional_split_daily": sql_file(
        "regional_split_daily",
        day="(select max(period_key) from ({}))".format(sql_file("ready_download_days", country=DE)),
    ),
    "region_sales_all_days": sql_file("region_sales_all_days"),
}
