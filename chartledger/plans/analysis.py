"""Analyses over many weeks: chart careers, market shares, corrections, release curves, unmatched works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import ALL_CHANNELS, APP, DE, DOWNLOAD, FREE_STREAM, PANEL_EXCLUDED_A, PANEL_EXCLUDED_B, PHYSICAL, PREMIUM_STREAM
from chartledger.functions.calendar import is_valid_day_key
from chartledger.operators.filters import catalog_filter, retailer_panel
from chartledger.operators.joins import segment_sales, small, with_articles
from chartledger.operators.measures import measure, pivot_channels, zero
from chartledger.operators.ranking import desc_then, rank_rows
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse, scan_sales


def chart_run_history(spark: SparkSession, location: str) -> DataFrame:
    """Every title's career in each weekly chart: last position, peak, weeks on chart and returns."""
    wh = read_warehouse(spark, location)
    chart = ["country", "chart_id"]
    latest = Window.partitionBy(*chart, "year", "week").orderBy(F.col("released_at").desc_nulls_last(), F.desc("edition_id"))
    editions = (
        wh.chart_editions.where((F.col("kind") == "CHART") & (F.col("grain") == "W") & (F.col("year") != 0))
        .withColumn("_latest", F.row_number().over(latest)).where("_latest = 1")
        .withColumn("edition_no", F.row_number().over(Window.partitionBy(*chart).orderBy("year", "week")))
        .select("edition_id", *chart, "year", "week", "edition_no")
    )
    entries = wh.chart_entries.select("edition_id", F.trim("code").alias("code"), F.trim("position").try_cast("int").alias("position"))
    best = (
        entries.where("position is not null and code is not null").join(small(editions), "edition_id")
        .groupBy(*chart, "year", "week", "edition_no", "code").agg(F.min("position").alias("position"))
    )
    career = Window.partitionBy(*chart, "code").orderBy("edition_no")
    gap = F.col("edition_no") - F.lag("edition_no").over(career)
    week = F.col("year") * 100 + F.col("week")
    return best.withColumns({
        "last_position": F.when(gap == 1, F.lag("position").over(career)),
        "peak_position": F.min("position").over(career),
        "weeks_on_chart": F.row_number().over(career),
        "first_week": F.first(week).over(career).cast("int"),
        "_return": F.when(gap > 1, 1).otherwise(0),
    }).withColumn("run_no", (1 + F.sum("_return").over(career)).cast("int")).select(
        *chart, "year", "week", "code", "position", "last_position", "peak_position", "weeks_on_chart", "first_week", "run_no"
    )


def distributor_market_shares(spark: SparkSession, location: str) -> DataFrame:
    """Each distributor's share per week, market and channel, for the week and the chart year so far."""
    wh = read_warehouse(spark, location)
    articles = wh.articles.where(catalog_filter(None, APP, music_only=True))
    known = F.col("panel_group").isNotNull() & ~F.col("panel_group").isin(*PANEL_EXCLUDED_B)
    panel = wh.retailers.where((F.col("country_id") != DE) | known)
    facts = segment_sales(scan_sales(wh, "W", channels=ALL_CHANNELS), articles, ["distributor"], panel)
    market = ["country_id", "channel_id", "year"]
    weekly = (
        facts.withColumn("year", F.floor(F.col("period_key") / 100).cast("int"))
        .groupBy(*market, "period_key", "distributor").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    # A chart year has 53 weeks at most.
    weeks = weekly.groupBy(*market).agg(F.collect_set("period_key").alias("_weeks"))
    sellers = weekly.groupBy(*market, "distributor").agg(F.min("period_key").alias("_from"))
    grid = sellers.join(weeks, market).select(
        *market, "distributor", F.explode(F.filter("_weeks", lambda w: w >= F.col("_from"))).alias("period_key")
    )
    sold = weekly.withColumnsRenamed({c: f"_{c}" for c in [*market, "period_key", "distributor"]})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*market, "period_key", "distributor"]]
    rows = grid.join(sold, same, "left").select(*market, "period_key", "distributor", *(F.coalesce(c, zero()).alias(c) for c in ("units", "revenue")))
    year = Window.partitionBy(*market, "distributor").orderBy("period_key")
    rows = rows.withColumns({"ytd_units": F.sum("units").over(year), "ytd_revenue": F.sum("revenue").over(year)})
    everyone = Window.partitionBy("country_id", "channel_id", "period_key")
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(everyone).cast("double"))
    return rows.select(
        "period_key", "country_id", "channel_id", "distributor",
        *(measure(c).alias(c) for c in ("units", "revenue", "ytd_units", "ytd_revenue")),
        share("units").alias("unit_share"), share("revenue").alias("revenue_share"),
        share("ytd_units").alias("ytd_unit_share"), share("ytd_revenue").alias("ytd_revenue_share"),
    )


def ranking_corrections(spark: SparkSession, location: str) -> DataFrame:
    """What late sales changed in each German weekly download ranking since its first load."""
    wh = read_warehouse(spark, location)
    loads = wh.loads.where("grain = 'W' and feed = 'D'").where((F.col("country_id") == DE) & (F.col("app_id") == APP))
    first_load = loads.groupBy("period_key").agg(F.min("loaded_at").alias("_first_load"))
    facts = scan_sales(wh, "W", country=DE, channels=[PHYSICAL, DOWNLOAD])
    panel = retailer_panel(wh.retailers, PANEL_EXCLUDED_A, DE, APP)
    articles = wh.articles.where(catalog_filter(DE, APP, feeds=["D"], runs=["DWN"]))
    facts = segment_sales(facts, articles, ["product_id"], panel).join(small(first_load), "period_key")
    early = F.col("loaded_at") <= F.col("_first_load")
    sums = facts.groupBy("period_key", "product_id").agg(
        *(measure(F.coalesce(F.sum(F.when(early, F.col(c))), zero())).alias(f"first_{c}") for c in ("units", "revenue")),
        *(measure(F.sum(c)).alias(f"now_{c}") for c in ("units", "revenue")),
        F.max(F.coalesce(early, F.lit(False))).alias("_early"),
    )
    ranked = rank_rows(sums, desc_then("now_units", "product_id"), by=["period_key"], name="now_rank")
    # Products that came later stand behind all others, so they move no first rank.
    order = [F.desc("_early"), *desc_then("first_units", "product_id")]
    ranked = rank_rows(ranked, order, by=["period_key"], name="first_rank")
    changed = (F.col("first_units") != F.col("now_units")) | (F.col("first_revenue") != F.col("now_revenue"))
    return ranked.where(changed).select(
        "period_key", "product_id", F.when(F.col("_early"), F.col("first_rank")).alias("first_rank"), "now_rank",
        "first_units", "now_units", "first_revenue", "now_revenue",
    )


def release_curves(spark: SparkSession, location: str) -> DataFrame:
    """Weekly and cumulative units of every work from its release week on."""
    wh = read_warehouse(spark, location)
    work = ["country_id", "work_id"]
    articles = wh.articles.where(catalog_filter(None, APP, music_only=True, matched=True))
    raw = F.col("release_date_raw")
    released = (
        articles.where(raw.rlike("^[0-9]{8}$")).withColumn("_day", raw.cast("int")).where(is_valid_day_key("_day"))
        .groupBy(*work).agg(F.to_date(F.min("_day").cast("string"), "yyyyMMdd").alias("_released"))
    )
    facts = distinct_facts(scan_sales(wh, "W"))
    newest = facts.groupBy("country_id").agg(F.max("period_key").alias("_newest"))
    weeks = wh.chart_weeks.where(F.col("app_id") == APP).select("country_id", "period_key", "start_date", "end_date")
    weeks = small(weeks)
    start = released.join(weeks, "country_id").where("_released between start_date and end_date").select(*work, F.col("period_key").alias("_from"))
    grid = (
        start.join(weeks.select("country_id", "period_key"), "country_id").where("period_key >= _from")
        .join(newest, "country_id").where("period_key <= _newest").select(*work, "period_key")
    )
    channels = {"phys": PHYSICAL, "dl": DOWNLOAD, "stream": (PREMIUM_STREAM, FREE_STREAM)}
    sales = pivot_channels(with_articles(facts, articles, ["work_id"]), [*work, "period_key"], channels, values=("units",))
    curve = Window.partitionBy(*work).orderBy("period_key")
    names = {f"{c}_units": F.coalesce(f"units_{c}", zero()).cast("decimal(18,4)") for c in channels}
    rows = grid.join(sales, [*work, "period_key"], "left").withColumns({"week_no": F.row_number().over(curve), **names})
    return rows.select(*work, "week_no", "period_key", *names, *(measure(F.sum(c).over(curve)).alias(f"total_{c}") for c in names))


def unmatched_work_proposals(spark: SparkSession, location: str) -> DataFrame:
    """For each article without a work: the work it seems to belong to, and the units left out until then."""
    wh = read_warehouse(spark, location)
    plain = lambda c: F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))
    articles = (
        wh.articles.where(catalog_filter(None, APP, music_only=True)).dropDuplicates(["country_id", "article_id"])
        .select("country_id", "article_id", "main_format", plain("artist").alias("_artist"), plain("title").alias("_title"),
                F.when(~F.coalesce("work_id", F.lit("")).isin("", "0"), F.col("work_id")).alias("_work"))
    )
    key = ["country_id", "main_format", "_artist", "_title"]
    named = (F.col("_artist") != "") & (F.col("_title") != "")
    groups = articles.where(named).groupBy(*(F.col(c).alias(f"g{c}") for c in key)).agg(
        F.count_distinct("_work").alias("_works"), F.min("_work").alias("_only"),
        F.min(F.when(F.col("_work").isNull(), F.col("article_id"))).alias("_first"),
    )
    open_ = articles.where("_work is null").join(groups, [F.col(c).eqNullSafe(F.col(f"g{c}")) for c in key], "left")
    sold = distinct_facts(scan_sales(wh, "W")).groupBy("country_id", "article_id").agg(F.sum("units").alias("_units"))
    return open_.join(sold, ["country_id", "article_id"], "left").select(
        "country_id", "article_id", F.coalesce("_works", F.lit(0)).cast("int").alias("candidates"),
        F.when(F.col("_works") == 1, F.col("_only")).alias("proposed_work_id"),
        F.coalesce("_first", "article_id").alias("group_article_id"), measure(F.coalesce("_units", zero())).alias("left_out_units"),
    )


SQL = {
    name: sql_file(name)
    for name in ("chart_run_history", "distributor_market_shares", "ranking_corrections", "release_curves", "unmatched_work_proposals")
}
