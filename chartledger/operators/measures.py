"""Aggregations: sums, channel pivots, rounding rules, period spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,4)"


def zero() -> Column:
    """0 as a reporting measure."""
    return F.lit(0).cast(MEASURE_TYPE)


def measure(c) -> Column:
    """Cast a sum to the reporting type decimal(18,4)."""
    return (F.col(c) if isinstance(c, str) else c).cast(MEASURE_TYPE)


def sum_sales(df: DataFrame, keys, units: str = "units", revenue: str = "revenue") -> DataFrame:
    """Sum units and revenue per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(
        measure(F.sum(units)).alias(units), measure(F.sum(revenue)).alias(revenue)
    )


def conditional_sum(value: str, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when none does."""
    return F.coalesce(F.sum(F.when(cond, F.col(value))), zero())


def pivot_channels(df: DataFrame, keys, channels: dict, values=("units", "revenue")) -> DataFrame:
    """Turn channels into side-by-side columns in a single aggregation.

    ``channels`` maps a column suffix to a channel id (or tuple of ids).
    Conditional sums need one shuffle, where ``pivot`` would plan two.
    """
    aggs = []
    for suffix, ids in channels.items():
        ids = ids if isinstance(ids, (list, tuple)) else (ids,)
        cond = F.col("channel_id").isin(list(ids))
        for v in values:
            aggs.append(measure(conditional_sum(v, cond)).alias(f"{v}_{suffix}"))
    return df.groupBy(*keys).agg(*aggs)


def round_half_away(c, decimals: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(F.col(c) if isinstance(c, str) else c, decimals)


def merge_regions(region_col: str, merges: dict) -> Column:
    """Region id after merging sub-regions into their parent region."""
    c = F.col(region_col)
    out = c
    for child, parent in merges.items():
        out = F.when(c == child, F.lit(parent)).otherwise(out)
    return out


# Copies of a group -------------------------------------------------------------

# Copies that are numbered at a time.
CHUNK = 100_000


def expand_copies(df: DataFrame, count: str, index: str = "_copy", chunk: int = CHUNK) -> DataFrame:
    """One row per copy: each row repeated ``count`` times, numbered 1..count in ``index``.

    Copies are generated as they are read, in chunks, so a row with any
    number of copies needs no more memory than one chunk of numbers.
    """
    n = F.col(count).cast("long")
    chunks = df.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))))
    last = F.least(n, F.col("_first") + chunk - 1)
    return chunks.withColumn(index, F.explode(F.sequence("_first", last))).drop("_first")
