"""Ranking without a single-partition window.

An unpartitioned ``row_number`` moves the whole result into one task. Here
the rows are range-sorted across all partitions, each row gets its position
inside its partition, and a small table of per-partition counts turns those
positions into global (or per-group) ranks. The tie-break is always part of
the sort, so ranks are deterministic.

The sorted, numbered rows are written once with a reliable checkpoint to the
shared checkpoint folder: the range bounds of a sort are sampled, so the
count table and the rows must come from the same materialized sort, and a
lost executor must not re-sample them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.session import shared_dir

_LOCAL_BITS = 33


def rank_rows(df: DataFrame, order, by=(), name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``by`` group.

    ``order`` is a list of sort columns (``F.desc("units")``, ...) that must
    make every row unique within its group. ``by`` holds keys of bounded
    cardinality (periods, markets, spans, recipients): the per-partition
    count table has at most (partitions + groups) rows and is broadcast.
    """
    by = list(by)
    sort_cols = [F.col(c).asc_nulls_first() for c in by] + list(order)
    numbered = df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
    shared_dir(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    return _positions(numbered, by, name)


def _positions(numbered: DataFrame, by: list, name: str) -> DataFrame:
    """``name`` from the ids ``_mid`` that each task has given its rows in order."""
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    stats = numbered.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select(
        *[F.col(c).alias(f"_g_{c}") for c in by], F.col("_part").alias("_s_part"), "_offset", "_first"
    )
    cond = [F.col("_part") == F.col("_s_part")] + [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in by]
    out = numbered.join(F.broadcast(stats), cond, "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
    return out.drop("_mid", "_part", "_s_part", "_local", "_offset", "_first", *[f"_g_{c}" for c in by])


def number_kept(ranked: DataFrame, keep: Column, by=(), name: str = "line_no") -> DataFrame:
    """The rows of ``rank_rows`` for which ``keep`` holds, numbered without gaps in the same order.

    ``ranked`` must come straight from ``rank_rows``: its rows still lie in
    order, so neither a sort nor a shuffle is needed.
    """
    kept = ranked.where(keep).withColumn("_mid", F.monotonically_increasing_id())
    return _positions(kept, list(by), name)


def rank_among_all(
    asked: DataFrame, scored: DataFrame, members: DataFrame, key: str, measure: str, by=(), name: str = "rank"
) -> DataFrame:
    """``asked`` with the columns of ``scored`` and each row's rank among all ``members`` of its group.

    Ranks are those of sorting every member in every ``by`` group, highest
    ``measure`` first and then by ``key``, where members without a row in
    ``scored`` count as 0. Yet the members are sorted once for all groups, and
    a group sorts only its scored rows. A member at 0 stands behind the
    positive ones, at its place among all members less the members before it
    that are not at 0. These are counted in a table with one bit per member.

    ``asked`` has the columns ``by`` and ``key``, ``scored`` one row at most
    for each of them and no null measure; ``members`` has a column ``key``.
    Asked keys that are no members are left out.
    """
    by = list(by)
    value = F.col(measure)
    places = rank_rows(members.select(key).distinct(), [F.col(key).asc_nulls_last()], name="_place")
    places = places.withColumn("_block", F.shiftright(F.col("_place") - 1, 6)).withColumn("_bit", (F.col("_place") - 1) % 64)
    total = places.count()
    ranked = rank_rows(scored, desc_then(measure, key), by, name="_sorted")
    groups = ranked.groupBy(*by).agg(F.count_if(value > 0).alias("_above"), F.count(F.lit(1)).alias("_scored"))

    bits = ranked.where(value != 0).join(places, key).groupBy(*by, "_block").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit"))).alias("_bits")
    )
    blocks = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(max(total - 1, 0) // 64))).alias("_block"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.join(bits, [*by, "_block"], "left").withColumn("_before", F.sum(F.bit_count("_bits")).over(earlier))

    out = asked.join(ranked, [*by, key], "left").join(places, key)
    out = out.join(F.broadcast(groups), by, "left").join(blocks, [*by, "_block"], "left")
    lower_bits = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("_bit")))
    before = F.coalesce("_before", F.lit(0)) + F.coalesce(F.bit_count(F.col("_bits").bitwiseAND(lower_bits)), F.lit(0))
    rank = (
        F.when(value > 0, F.col("_sorted"))
        .when(value < 0, F.col("_sorted") + total - F.col("_scored"))
        .otherwise(F.coalesce("_above", F.lit(0)) + F.col("_place") - before)
    )
    return out.withColumn(name, rank.cast("int")).drop(
        "_place", "_block", "_bit", "_sorted", "_above", "_scored", "_bits", "_before"
    )


def top_n(df: DataFrame, order, n: int, by=(), name: str = "rank") -> DataFrame:
    """Rank within ``by`` groups and keep ranks 1..n.

    Without groups every task first keeps its own best n rows, and only those
    are sorted.
    """
    if not by:
        df = df.orderBy(*order).limit(n)
    return rank_rows(df, order, by, name).where(F.col(name) <= n)


def number_lines(df: DataFrame, order_col: str, by=(), name: str = "line_no") -> DataFrame:
    """Gap-free line numbers in the order of an earlier rank."""
    return rank_rows(df, [F.col(order_col).asc()], by, name)


def desc_then(measure: str, *keys: str) -> list[Column]:
    """Sort: ``measure`` descending, then keys ascending (the tie-break)."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
