"""Product rankings of downloads and physical sales (weekly, daily, monthly).

A ranking sums the period's units and revenue per product, ranks all
products by units (product id breaks ties), and only then describes each
product by its header article. A product without a header takes its rank
and disappears, so ranks can have gaps; ``line_no`` numbers the surviving
rows without gaps.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, AT, CH, DE, DOWNLOAD, PANEL_EXCLUDED_A, PHYSICAL
from chartledger.functions.cleaning import average_price
from chartledger.operators.filters import catalog_filter, retailer_panel
from chartledger.operators.joins import not_collected, product_headers, segment_sales
from chartledger.operators.measures import sum_sales
from chartledger.operators.ranking import desc_then, number_kept, rank_rows
from chartledger.plans.defaults import PeriodNotReady, newest, previous_month_key, run_date
from chartledger.plans.sqlfiles import newest_sql, sql_file
from chartledger.sources.schemas import FACT_TABLES
from chartledger.sources.warehouse import Warehouse, read_warehouse, scan_sales

HEADER_COLUMNS = ["isrc", "artist", "title", "label", "distributor_short", "archive_no", "firm_code"]

RANKING_COLUMNS = [
    "period_key", "rank", "line_no", "product_id", *HEADER_COLUMNS, "units", "revenue", "avg_price",
]


@dataclass(frozen=True)
class RankingSpec:
    """Filters of one ranking variant."""

    country: int
    grain: str
    channels: tuple = (PHYSICAL, DOWNLOAD)
    panel_excluded: tuple | None = None


WEEK_DE = RankingSpec(DE, "W", panel_excluded=PANEL_EXCLUDED_A)
DAY_DE = RankingSpec(DE, "T", panel_excluded=PANEL_EXCLUDED_A)
MONTH_DE = RankingSpec(DE, "M", panel_excluded=PANEL_EXCLUDED_A)
WEEK_AT = RankingSpec(AT, "W")
MONTH_AT = RankingSpec(AT, "M", channels=(DOWNLOAD,))
WEEK_CH = RankingSpec(CH, "W")


def product_sums(
    wh: Warehouse, spec: RankingSpec, first: int, last: int | None = None, periods=None
) -> DataFrame:
    """Per (period, product): unit and revenue sums.

    ``periods`` restricts the range [first, last] to a list of periods.
    """
    last = first if last is None else last
    facts = scan_sales(wh, spec.grain, country=spec.country, first=first, last=last, channels=spec.channels)
    if periods is not None:
        facts = facts.where(F.col("period_key").isin([int(p) for p in periods]))
    panel = retailer_panel(wh.retailers, spec.panel_excluded, spec.country, APP)
    articles = not_collected(wh.articles.where(catalog_filter(spec.country, APP, feeds=["D"], runs=["DWN"])))
    facts = segment_sales(facts, articles, ["product_id"], panel)
    return sum_sales(facts, ["period_key", "product_id"])


def describe_products(sums: DataFrame, wh: Warehouse, country: int, extra_columns=()) -> DataFrame:
    """Attach header attributes; ``has_header`` is null for products without a header."""
    headers = product_headers(
        wh.articles.where((F.col("country_id") == country) & (F.col("app_id") == APP)),
        by="suffix",
        columns=[*HEADER_COLUMNS, *extra_columns],
    ).drop("country_id", "app_id", "article_id").withColumn("has_header", F.lit(True))
    return sums.join(headers, "product_id", "left")


def product_ranking(wh: Warehouse, spec: RankingSpec, period: int, extra_columns=()) -> DataFrame:
    """The ranking report of one period (``extra_columns``: more header attributes)."""
    return product_rankings_for(wh, spec, [period], extra_columns)


def product_rankings_for(wh: Warehouse, spec: RankingSpec, periods, extra_columns=()) -> DataFrame:
    """The ranking reports of several periods in one job (ranks and line numbers per period).

    Headers are attached before the sort, so that one sort gives both the
    rank among all products and the line numbers of those with a header.
    """
    periods = sorted({int(p) for p in periods})
    sums = describe_products(product_sums(wh, spec, periods[0], periods[-1], periods), wh, spec.country, extra_columns)
    ranked = rank_rows(sums, desc_then("units", "product_id"), by=["period_key"])
    numbered = number_kept(ranked, F.col("has_header"), by=["period_key"])
    return numbered.withColumn("avg_price", average_price("revenue", "units")).select(
        *RANKING_COLUMNS, *extra_columns
    )


def closed_month(wh: Warehouse, country: int, feed: str = "D", today: dt.date | None = None) -> int:
    """Newest loaded month, accepted only when it is the month before ``today``.

    Without ``today`` the newest load's day counts, for reports on a past
    state of the warehouse; a scheduled run gives the real day, so that a
    stalled feed is noticed.
    """
    month = newest(wh, "M", country, [feed])
    expected = previous_month_key(today or run_date(wh))
    if month != expected:
        raise PeriodNotReady(f"newest month {month} is not the closed month {expected}")
    return month


# Jobs ----------------------------------------------------------------------

def download_ranking_week_de(spark: SparkSession, location: str, week: int | None = None) -> DataFrame:
    """Weekly German download ranking for the Monday delivery (default: newest week of feed D)."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, WEEK_DE, week or newest(wh, "W", DE, ["D"]))


def download_ranking_day_de(spark: SparkSession, location: str, day: int | None = None) -> DataFrame:
    """Daily German download ranking (default: the newest loaded day of feed D)."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, DAY_DE, day or newest(wh, "T", DE, ["D"]))


def download_ranking_month_de(
    spark: SparkSession, location: str, month: int | None = None, today: dt.date | None = None
) -> DataFrame:
    """Monthly German download ranking for the closed previous month."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, MONTH_DE, month or closed_month(wh, DE, today=today))


def download_ranking_week_at(spark: SparkSession, location: str, week: int | None = None) -> DataFrame:
    """Weekly Austrian download ranking (default: newest week loaded for Austria)."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, WEEK_AT, week or newest(wh, "W", AT))


def download_ranking_month_at(spark: SparkSession, location: str, month: int | None = None) -> DataFrame:
    """Monthly Austrian download ranking (default: newest month loaded for Austria)."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, MONTH_AT, month or newest(wh, "M", AT))


def download_ranking_week_ch(spark: SparkSession, location: str, week: int | None = None) -> DataFrame:
    """Weekly Swiss download ranking (default: newest week loaded for Switzerland)."""
    wh = read_warehouse(spark, location)
    return product_ranking(wh, WEEK_CH, week or newest(wh, "W", CH))


# Reference SQL (DuckDB) ----------------------------------------------------

def product_ranking_sql(spec: RankingSpec, period_sql: str, extra_columns=()) -> str:
    """The ranking report in DuckDB SQL, for comparison in tests."""
    panel = (
        "true" if spec.panel_excluded is None
        else f"r.panel_group is not null and r.panel_group not in ({', '.join(map(str, spec.panel_excluded))})"
    )
    return sql_file(
        "product_ranking",
        period=period_sql,
        facts=FACT_TABLES[spec.grain],
        country=spec.country,
        channels=", ".join(map(str, spec.channels)),
        panel=panel,
        header_extra="".join(f", a.{c}" for c in extra_columns),
        select_extra="".join(f", h.{c}" for c in extra_columns),
    )


SQL = {
    "download_ranking_week_de": product_ranking_sql(WEEK_DE, newest_sql("W", DE, "D")),
    "download_ranking_day_de": product_ranking_sql(DAY_DE, newest_sql("T", DE, "D")),
    "download_ranking_month_de": product_ranking_sql(MONTH_DE, newest_sql("M", DE, "D")),
    "download_ranking_week_at": product_ranking_sql(WEEK_AT, newest_sql("W", AT)),
    "download_ranking_month_at": product_ranking_sql(MONTH_AT, newest_sql("M", AT)),
    "download_ranking_week_ch": product_ranking_sql(WEEK_CH, newest_sql("W", CH)),
}


# Rankings of many periods and markets in one job ---------------------------

ALL_PERIODS_COLUMNS = ["grain", "period_key", "country_id", "product_id", "rank", "units", "revenue"]


def product_rankings(wh: Warehouse, grains=("W", "M"), channels=(PHYSICAL, DOWNLOAD)) -> DataFrame:
    """Download-product ranks in every period and market of the given grains.

    One scan per grain; the rank is computed per (grain, period, market) by
    the distributed ranking, so a backfill of all periods is one job.
    """
    articles = wh.articles.where(catalog_filter(None, APP, feeds=["D"], runs=["DWN"]))
    sums = None
    for grain in grains:
        facts = segment_sales(scan_sales(wh, grain, channels=channels), articles, ["product_id"], wh.retailers)
        s = sum_sales(facts, ["period_key", "country_id", "product_id"]).withColumn("grain", F.lit(grain))
        sums = s if sums is None else sums.unionByName(s)
    ranked = rank_rows(sums, desc_then("units", "product_id"), by=["grain", "period_key", "country_id"])
    return ranked.select(*ALL_PERIODS_COLUMNS)


def product_rankings_all_periods(spark: SparkSession, location: str) -> DataFrame:
    """Product ranks of every loaded week and month of every market (a backfill)."""
    return product_rankings(read_warehouse(spark, location))


WEEKLY_MARKETS = (WEEK_DE, WEEK_AT, WEEK_CH)


def weekly_rankings(wh: Warehouse, week: int, specs=WEEKLY_MARKETS) -> DataFrame:
    """The weekly rankings of several markets for one week, computed together.

    Each market keeps its own panel rule; facts of all markets are read in
    one scan and ranked per market.
    """
    countries = [s.country for s in specs]
    facts = scan_sales(wh, "W", country=countries, first=week, last=week, channels=[PHYSICAL, DOWNLOAD])
    panel = None
    for spec in specs:
        p = retailer_panel(wh.retailers, spec.panel_excluded, spec.country, APP)
        panel = p if panel is None else panel.unionByName(p)
    articles = wh.articles.where(catalog_filter(countries, APP, feeds=["D"], runs=["DWN"]))
    facts = segment_sales(facts, articles, ["product_id"], panel)
    sums = sum_sales(facts, ["country_id", "product_id"])
    ranked = rank_rows(sums, desc_then("units", "product_id"), by=["country_id"])
    headers = product_headers(
        wh.articles.where(F.col("country_id").isin(countries) & (F.col("app_id") == APP)),
        by="suffix",
        columns=[],
    ).select("country_id", "product_id")
    return ranked.join(headers, ["country_id", "product_id"], "left_semi").select(
        "country_id", "rank", "product_id", "units", "revenue"
    )


def weekly_rankings_all_markets(spark: SparkSession, location: str, week: int | None = None) -> DataFrame:
    """German, Austrian and Swiss weekly rankings of one week (default: newest German download week)."""
    wh = read_warehouse(spark, location)
    return weekly_rankings(wh, week or newest(wh, "W", DE, ["D"]))


SQL["product_rankings_all_periods"] = sql_file("product_rankings_all_periods")
SQL["weekly_rankings_all_markets"] = sql_file("weekly_rankings_all_markets", week=newest_sql("W", DE, "D"))
