"""Joins of facts to the catalogue, the retailer panel and headers.

Catalogue and panel grow with the data, so their joins carry no broadcast
hint: adaptive execution broadcasts a side only after measuring it below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise runs a sort-merge join,
splitting skewed partitions (a hot article) on the way. Only tables that are
fixed configuration (ownership, blocklist, load log, calendars, chart
editions) are broadcast explicitly, and only when the optimizer's size
estimate proves them small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.sources.warehouse import distinct_facts, with_revenue_zero

MARKET = ["country_id", "app_id"]
ARTICLE_KEY = MARKET + ["article_id"]
RETAILER_KEY = MARKET + ["retailer_id"]

# Largest estimated size of a table that is broadcast on an explicit hint.
SMALL_TABLE_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``'s result, without running a job.

    For scans of Parquet files the estimate is derived from the file sizes
    (filters and projections only shrink the real result), so it bounds the
    real size from above; ``None`` when the optimizer has no estimate.
    """
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def small(df: DataFrame, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """Broadcast hint for a table whose estimated size is at most ``max_bytes``.

    A larger or unknown size leaves the join to adaptive execution, which
    broadcasts only after measuring the real size and otherwise sort-merges.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def not_collected(catalogue: DataFrame) -> DataFrame:
    """Keep the catalogue from being broadcast, for reports of which one run computes many.

    A broadcast table passes through Spark's driver, once for each report, and
    compressed files make a catalogue look small enough for that. Its join
    shuffles the facts or sums instead.
    """
    return catalogue.hint("merge")


def with_articles(facts: DataFrame, articles: DataFrame, columns, how: str = "inner") -> DataFrame:
    """Attach catalogue columns to facts on (country, app, article)."""
    cols = [c for c in columns if c not in ARTICLE_KEY]
    return facts.join(articles.select(*ARTICLE_KEY, *cols), ARTICLE_KEY, how)


def in_panel(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep facts whose retailer is in the (filtered) panel."""
    return facts.join(panel.select(*RETAILER_KEY), RETAILER_KEY, "left_semi")


def with_retailers(facts: DataFrame, retailers: DataFrame, columns) -> DataFrame:
    cols = [c for c in columns if c not in RETAILER_KEY]
    return facts.join(retailers.select(*RETAILER_KEY, *cols), RETAILER_KEY, "inner")


def segment_sales(facts: DataFrame, articles: DataFrame, columns=(), panel: DataFrame | None = None) -> DataFrame:
    """Facts of a catalogue segment and panel, repeated rows counted once and null revenue as 0.

    The joins come first: they drop most rows, and only the others are then
    shuffled to find the repeated ones.
    """
    facts = with_articles(facts, articles, columns)
    if panel is not None:
        facts = in_panel(facts, panel)
    return with_revenue_zero(distinct_facts(facts))


def first_per_key(df: DataFrame, keys, order_col: str = "article_id") -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    Implemented as an aggregate of ``min(struct(order_col, ...))`` so that it
    is a partial-plus-final aggregation, not a window over a whole group.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_h")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_h.{c}").alias(c) for c in [order_col] + rest])


def product_headers(articles: DataFrame, by: str = "suffix", columns=()) -> DataFrame:
    """Header article of each product, keyed by (country, app, product_id).

    ``by="suffix"``: the header's article id without its first character is
    the product id. ``by="product"``: the header carries the product id.
    Several headers for one product resolve to the smallest article id.
    """
    h = articles.where(F.col("is_product_header") == 1)
    if by == "suffix":
        h = h.withColumn("_pid", F.substring(F.col("article_id"), 2, 1 << 30))
    else:
        h = h.withColumn("_pid", F.col("product_id"))
    h = h.select(*MARKET, "_pid", "article_id", *[c for c in columns if c not in ("article_id", "product_id")])
    h = not_collected(first_per_key(h, MARKET + ["_pid"]))
    return h.withColumnRenamed("_pid", "product_id")


def work_headers(articles: DataFrame, columns=(), runs=("DE", "DWN")) -> DataFrame:
    """Header article of each work, keyed by (country, app, work_id)."""
    h = articles.where((F.col("is_work_header") == 1) & F.col("run").isin(list(runs)))
    h = h.select(*MARKET, "work_id", "article_id", *[c for c in columns if c not in ("article_id", "work_id")])
    return not_collected(first_per_key(h, MARKET + ["work_id"]))
