"""Per-recipient article sales: own articles only (downloads) or all with
competitors' revenue hidden (Swiss physical sales)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, AT, CH, DE, DOWNLOAD, PANEL_EXCLUDED_A, PHYSICAL
from chartledger.functions.cleaning import average_price, format_code_4, genre_code_short
from chartledger.operators.disclosure import fan_out, mask_unless, own_rows
from chartledger.operators.filters import catalog_filter, retailer_panel
from chartledger.operators.joins import ARTICLE_KEY, not_collected, segment_sales, small, with_articles
from chartledger.operators.measures import sum_sales
from chartledger.plans.defaults import newest
from chartledger.plans.sqlfiles import newest_sql, sql_file
from chartledger.sources.files import LATIN1, UTF8
from chartledger.sources.schemas import FACT_TABLES
from chartledger.sources.warehouse import Warehouse, read_warehouse, scan_sales

OWN_COLUMNS = [
    "recipient", "period_key", "article_id", "isrc", "artist", "title", "format_id", "firm_code",
    "display_code", "units", "revenue", "avg_price",
]


@dataclass(frozen=True)
class OwnSalesSpec:
    country: int
    grain: str
    channels: tuple
    key_kind: str
    panel_excluded: tuple | None = None


DAY_DE = OwnSalesSpec(DE, "T", (DOWNLOAD,), "firm", PANEL_EXCLUDED_A)
WEEK_DE = OwnSalesSpec(DE, "W", (DOWNLOAD,), "firm", PANEL_EXCLUDED_A)
MONTH_DE = OwnSalesSpec(DE, "M", (PHYSICAL, DOWNLOAD), "firm", PANEL_EXCLUDED_A)
WEEK_AT = OwnSalesSpec(AT, "W", (DOWNLOAD,), "display")
MONTH_AT = OwnSalesSpec(AT, "M", (DOWNLOAD,), "firm")
SPECS = (DAY_DE, WEEK_DE, MONTH_DE, WEEK_AT, MONTH_AT)


def encoding(spec: OwnSalesSpec) -> str:
    """The encoding of a report's files: Austrian weekly ones are UTF-8."""
    return UTF8 if spec == WEEK_AT else LATIN1


def own_article_sales(wh: Warehouse, spec: OwnSalesSpec, period: int) -> DataFrame:
    """Article sums of a period, one row per recipient and article it owns.

    The entitlement join runs after the article sums, on the small
    aggregated side, and never below a rank.
    """
    facts = scan_sales(wh, spec.grain, country=spec.country, first=period, last=period, channels=spec.channels)
    panel = retailer_panel(wh.retailers, spec.panel_excluded, spec.country, APP)
    articles = not_collected(wh.articles.where(catalog_filter(spec.country, APP, feeds=["D"], runs=["DWN"])))
    attrs = ["isrc", "artist", "title", "format_id", "firm_code", "display_code"]
    sums = sum_sales(segment_sales(facts, articles, panel=panel), ["period_key", *ARTICLE_KEY])
    sums = with_articles(sums, articles, attrs)
    owned = own_rows(sums, wh.ownership, spec.key_kind)
    out = owned.withColumn("avg_price", average_price("revenue", "units")).select(*OWN_COLUMNS)
    return out.orderBy("recipient", F.desc("units"), "article_id")


def _own_job(spec: OwnSalesSpec, feed: str = "D"):
    def job(spark: SparkSession, location: str, period: int | None = None) -> DataFrame:
        wh = read_warehouse(spark, location)
        return own_article_sales(wh, spec, period or newest(wh, spec.grain, spec.country, [feed]))

    return job


own_article_sales_day_de = _own_job(DAY_DE)
own_article_sales_day_de.__doc__ = "Daily German download sales of each recipient's own articles."
own_article_sales_week_de = _own_job(WEEK_DE)
own_article_sales_week_de.__doc__ = "Weekly German download sales of each recipient's own articles."
own_article_sales_month_de = _own_job(MONTH_DE)
own_article_sales_month_de.__doc__ = "Monthly German download and physical sales of each recipient's own articles."
own_article_sales_week_at = _own_job(WEEK_AT)
own_article_sales_week_at.__doc__ = "Weekly Austrian download sales of the articles of each recipient's display codes."
own_article_sales_month_at = _own_job(MONTH_AT)
own_article_sales_month_at.__doc__ = "Monthly Austrian download sales of the articles of each recipient's firm codes."


# Swiss physical sales --------------------------------------------------------

PHYSICAL_CH_COLUMNS = [
    "recipient", "period_key", "start_date", "end_date", "article_id", "ean", "artist", "title",
    "main_product_id", "format_code", "format", "genre_code", "genre", "units", "display_code",
    "distributor", "label", "revenue",
]


def physical_sums(wh: Warehouse, week: int, country: int = CH, feed: str = "I", run: str = "INT") -> DataFrame:
    """Weekly physical sales per article with week bounds."""
    facts = scan_sales(wh, "W", country=country, first=week, last=week, channels=[PHYSICAL]).where(F.col("sales_feed") == feed)
    articles = not_collected(wh.articles.where(catalog_filter(country, APP, feeds=[feed], runs=[run])))
    attrs = [
        "ean", "artist", "title", "main_product_id", "format_code", "format", "genre_code", "genre",
        "display_code", "distributor", "label",
    ]
    facts = segment_sales(facts, articles, attrs)
    sums = facts.groupBy("period_key", "country_id", "app_id", "article_id").agg(
        F.sum("units").cast("decimal(18,4)").alias("units"),
        F.sum("revenue").cast("decimal(18,4)").alias("revenue"),
        *[F.min(c).alias(c) for c in attrs],
    )
    bounds = small(wh.chart_weeks.select("period_key", "country_id", "app_id", "start_date", "end_date"))
    sums = sums.join(bounds, ["period_key", "country_id", "app_id"], "left")
    return sums.withColumn("format_code", format_code_4("format_code")).withColumn(
        "genre_code", genre_code_short("genre_code")
    )


def by_code_and_ean() -> list:
    """The order of articles in the physical sales of every recipient."""
    return [
        F.col("display_code").asc_nulls_last(),
        F.col("ean").try_cast("decimal(20,0)").asc_nulls_last(),
        F.col("article_id").asc(),
    ]


def disclose_physical(sums: DataFrame, ownership: DataFrame) -> DataFrame:
    """``sums`` for every recipient: all units, but revenue only of the recipient's own display codes."""
    out = fan_out(sums, ownership, "display")
    return out.withColumn("revenue", mask_unless("revenue", F.col("owned")))


def physical_article_sales(wh: Warehouse, week: int) -> DataFrame:
    """Weekly Swiss physical sales per article, for every recipient."""
    out = disclose_physical(physical_sums(wh, week), wh.ownership).select(*PHYSICAL_CH_COLUMNS)
    return out.orderBy("recipient", *by_code_and_ean())


def physical_article_sales_week_ch(spark: SparkSession, location: str, week: int | None = None) -> DataFrame:
    """Weekly Swiss physical sales per recipient (default: newest week of feed I)."""
    wh = read_warehouse(spark, location)
    return physical_article_sales(wh, week or newest(wh, "W", CH, ["I"]))


# Reference SQL (DuckDB) ------------------------------------------------------

def own_article_sales_sql(spec: OwnSalesSpec, period_sql: str) -> str:
    panel = (
        "true" if spec.panel_excluded is None
        else f"r.panel_group is not null and r.panel_group not in ({', '.join(map(str, spec.panel_excluded))})"
    )
    code = "cast(s.firm_code as varchar)" if spec.key_kind == "firm" else "s.display_code"
    return sql_file(
        "own_article_sales",
        facts=FACT_TABLES[spec.grain], period=period_sql, country=spec.country,
        channels=", ".join(map(str, spec.channels)), panel=panel, kind=spec.key_kind, code=code,
    )


SQL = {
    "own_article_sales_day_de": own_article_sales_sql(DAY_DE, newest_sql("T", DE, "D")),
    "own_article_sales_week_de": own_article_sales_sql(WEEK_DE, newest_sql("W", DE, "D")),
    "own_article_sales_month_de": own_article_sales_sql(MONTH_DE, newest_sql("M", DE, "D")),
    "own_article_sales_week_at": own_article_sales_sql(WEEK_AT, newest_sql("W", AT, "D")),
    "own_article_sales_month_at": own_article_sales_sql(MONTH_AT, newest_sql("M", AT, "D")),
    "physical_article_sales_week_ch": sql_file("physical_article_sales_week_ch", week=newest_sql("W", CH, "I")),
}
