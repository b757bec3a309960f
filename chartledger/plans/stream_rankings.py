"""Monthly music-streaming rankings over three spans, and to-date totals.

A span is the month itself, the calendar year to date (January..M) or the
fiscal year to date (April..M; January to March belong to the year that
began the previous April). All spans come from one scan of the monthly
facts: rows are first summed per (month, product), which shrinks them to at
most one row per product and month, and only those sums are fanned out to
the spans (and, for a history, the report months) they count toward. Each
partial sum feeds at most 1 + 12 + 12 targets, so the fan-out is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, DE, FREE_STREAM, PREMIUM_STREAM
from chartledger.functions.calendar import fiscal_start, is_valid_month_key, month_from_index, month_index, year_start
from chartledger.functions.cleaning import release_date_text
from chartledger.operators.filters import catalog_filter, exclude_articles
from chartledger.operators.joins import not_collected, product_headers, segment_sales, with_articles
from chartledger.operators.measures import measure, pivot_channels, sum_sales
from chartledger.operators.ranking import desc_then, rank_rows
from chartledger.plans.defaults import newest
from chartledger.plans.sqlfiles import newest_sql, sql_file
from chartledger.sources.warehouse import Warehouse, clean_facts, read_warehouse, scan_sales

SPANS = ("month", "ytd", "fytd")

RANKING_COLUMNS = [
    "span", "span_label", "rank", "product_id", "ean", "artist", "title", "distributor", "firm_code", "label",
    "distributor_short", "genre", "release_date", "units_total", "units_premium", "units_free",
]

HISTORY_COLUMNS = ["month", "span", "rank", "product_id", "units_total", "units_premium", "units_free"]

HEADER_COLUMNS = [
    "ean", "artist", "title", "distributor", "firm_code", "label", "distributor_short", "genre", "release_date_raw",
]

# Catalogue segment of the streaming singles ranking.
STREAM_SEGMENT = dict(
    feeds=["D"],
    runs=["DWN"],
    music_only=True,
    main_formats=["S"],
    media=["A", "V"],
    genre_groups=[10100, 10200],
    genre_codes_excluded=["10112", "10124"],
)


def span_first(span: str, month) -> Column:
    """First month key of a span ending in ``month``."""
    if span == "month":
        return F.col(month) if isinstance(month, str) else month
    if span == "ytd":
        return year_start(month)
    return fiscal_start(month)


def stream_month_sums(wh: Warehouse, first: int, last: int, country: int = DE) -> DataFrame:
    """Premium and free stream units per (month, product) in a month range."""
    articles = exclude_articles(
        wh.articles.where(catalog_filter(country, APP, **STREAM_SEGMENT)), wh.blocked_articles
    )
    facts = scan_sales(wh, "M", country=country, first=first, last=last, channels=[PREMIUM_STREAM, FREE_STREAM])
    facts = segment_sales(facts, not_collected(articles), ["product_id"], wh.retailers)
    sums = pivot_channels(
        facts, ["period_key", "product_id"], {"premium": PREMIUM_STREAM, "free": FREE_STREAM}, values=("units",)
    )
    return sums


def _ranked(spans: DataFrame, by: list[str], n: int) -> DataFrame:
    spans = spans.withColumn("units_total", measure(F.col("units_premium") + F.col("units_free")))
    ranked = rank_rows(spans, desc_then("units_total", "product_id"), by=by)
    return ranked.where(F.col("rank") <= n)


def describe(ranked: DataFrame, wh: Warehouse, country: int = DE) -> DataFrame:
    """Header attributes by product number; headerless products vanish."""
    headers = product_headers(
        wh.articles.where((F.col("country_id") == country) & (F.col("app_id") == APP)),
        by="product",
        columns=HEADER_COLUMNS,
    ).drop("country_id", "app_id", "article_id")
    return ranked.join(headers, "product_id", "inner").withColumn(
        "release_date", release_date_text("release_date_raw")
    )


def streaming_ranking(wh: Warehouse, month: int, n: int = 50000) -> DataFrame:
    """The three span rankings of one month, up to ``n`` products each."""
    firsts = {
        "month": month,
        "ytd": (month // 100) * 100 + 1,
        "fytd": (month // 100 if month % 100 >= 4 else month // 100 - 1) * 100 + 4,
    }
    sums = stream_month_sums(wh, min(firsts.values()), month)
    span = F.explode(
        F.array_compact(
            F.array(*[F.when(F.col("period_key") >= firsts[s], F.lit(s)) for s in SPANS])
        )
    ).alias("span")
    spans = sums.select(span, "product_id", "units_premium", "units_free")
    spans = spans.groupBy("span", "product_id").agg(
        measure(F.sum("units_premium")).alias("units_premium"), measure(F.sum("units_free")).alias("units_free")
    )
    ranked = _ranked(spans, ["span"], n)
    labels = F.create_map(*[x for s in SPANS for x in (F.lit(s), F.lit(f"{firsts[s]}-{month}"))])
    out = describe(ranked, wh).withColumn("span_label", labels[F.col("span")])
    return out.select(*RANKING_COLUMNS)


def streaming_ranking_month(spark: SparkSession, location: str, month: int | None = None, n: int = 50000) -> DataFrame:
    """Monthly German streaming singles ranking (default: newest month loaded for feed S)."""
    wh = read_warehouse(spark, location)
    return streaming_ranking(wh, month or newest(wh, "M", DE, ["S"]), n)


def month_targets(p: Column, first: int, last: int) -> Column:
    """(month, span) pairs that a month ``p`` counts toward, within [first, last].

    ``month``: p itself. ``ytd``: p up to December of its year. ``fytd``: p
    up to the March that closes its fiscal year.
    """
    idx = month_index(p)
    lo_i, hi_i = month_index(F.lit(first)), month_index(F.lit(last))
    year_end = month_index(((p / 100).cast("int") * 100 + 12).cast("int"))
    fiscal_end = month_index(fiscal_start(p)) + 11

    def targets(span: str, end: Column) -> Column:
        start = F.greatest(idx, lo_i)
        stop = F.least(end, hi_i)
        seq = F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))
        return F.transform(seq, lambda i: F.struct(month_from_index(i).alias("month"), F.lit(span).alias("span")))

    return F.concat(targets("month", idx), targets("ytd", year_end), targets("fytd", fiscal_end))


def streaming_ranking_range(wh: Warehouse, first: int, last: int, n: int = 50000) -> DataFrame:
    """The streaming rankings of every month in [first, last], all spans, in one job."""
    fiscal_first = (first // 100 if first % 100 >= 4 else first // 100 - 1) * 100 + 4
    sums = stream_month_sums(wh, min(fiscal_first, (first // 100) * 100 + 1), last)
    t = sums.select(F.explode(month_targets(F.col("period_key"), first, last)).alias("t"), "product_id",
                    "units_premium", "units_free")
    spans = t.groupBy(F.col("t.month").alias("month"), F.col("t.span").alias("span"), "product_id").agg(
        measure(F.sum("units_premium")).alias("units_premium"), measure(F.sum("units_free")).alias("units_free")
    )
    ranked = _ranked(spans, ["month", "span"], n)
    return describe(ranked, wh).select(*HISTORY_COLUMNS)


def loaded_stream_months(wh: Warehouse, country: int = DE) -> tuple[int, int]:
    row = (
        wh.loads.where(
            (F.col("grain") == "M") & (F.col("country_id") == country) & (F.col("app_id") == APP)
            & (F.col("feed") == "S") & is_valid_month_key("period_key")
        )
        .agg(F.min("period_key").alias("lo"), F.max("period_key").alias("hi"))
        .first()
    )
    return int(row.lo), int(row.hi)


def streaming_ranking_history(
    spark: SparkSession, location: str, first: int | None = None, last: int | None = None, n: int = 50000
) -> DataFrame:
    """Streaming rankings recomputed for a range of months (default: all loaded stream months)."""
    wh = read_warehouse(spark, location)
    if first is None or last is None:
        lo, hi = loaded_stream_months(wh)
        first, last = first or lo, last or hi
    return streaming_ranking_range(wh, first, last, n)


# Period-to-date totals -------------------------------------------------------

def period_to_date(wh: Warehouse) -> DataFrame:
    """Month, year-to-date and fiscal-year-to-date totals for every month with facts.

    Facts are summed per (month, market, product, channel) first; each sum
    is then sent to the report months it counts toward, and only months
    that have facts are kept (a semi join against the distinct months).
    """
    facts = clean_facts(wh, "M", app=APP)
    facts = with_articles(facts, wh.articles, ["product_id"])
    monthly = sum_sales(facts, ["period_key", "country_id", "product_id", "channel_id"])
    months = wh.facts("M").select(F.col("period_key").alias("month")).distinct()
    lo_hi = months.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).first()
    if lo_hi is None or lo_hi.lo is None:
        return monthly.select(
            F.col("period_key").alias("month"), F.lit("month").alias("span"), "country_id", "product_id",
            "channel_id", "units", "revenue",
        ).limit(0)
    t = monthly.select(
        F.explode(month_targets(F.col("period_key"), int(lo_hi.lo), int(lo_hi.hi))).alias("t"),
        "country_id", "product_id", "channel_id", "units", "revenue",
    ).select(F.col("t.month").alias("month"), F.col("t.span").alias("span"), "country_id", "product_id",
             "channel_id", "units", "revenue")
    t = t.join(F.broadcast(months), "month", "left_semi")
    keys = ["month", "span", "country_id", "product_id", "channel_id"]
    return sum_sales(t, keys)


def period_to_date_totals(spark: SparkSession, location: str) -> DataFrame:
    """Month, YTD and fiscal-YTD totals per product and channel for every month."""
    return period_to_date(read_warehouse(spark, location))


# Reference SQL (DuckDB) ----------------------------------------------------

SQL = {
    "streaming_ranking_month": sql_file("streaming_ranking_month", month=newest_sql("M", DE, "S")),
    "streaming_ranking_history": sql_file("streaming_ranking_history"),
    "period_to_date_totals": sql_file("period_to_date_totals"),
}
