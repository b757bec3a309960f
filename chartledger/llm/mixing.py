"""Mixing sources to target weights with the cube method.

Each source gets a target number of words by weight. A document of a source
is expected target / size times in the mix; the whole part is certain, and
the cube method decides on the rest. It moves the fractions of three documents
at a time along the one direction that changes neither the expected number of
words nor of documents, until one of them is 0 or 1. Blocks of documents are
settled side by side; each leaves two open fractions at most, which meet in
the next round. Only the last two of a source are settled by chance, words
before documents.

Decisions depend on the rows alone, so reruns agree. Rows that share source,
key and size form a unit: the whole part of their common expectation is certain
too, and the cube method decides on one last row of them. Texts of any length
count as their number of words. A null source is a source of its own; documents
without words are taken with no effect on the totals. Other columns pass
through; added ones replace those of the same name.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.llm.common import SPACED_WORD, cut, small, table, whole_rows

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the documents.
SHARE = 1.5
#: No source is taken more often than this.
MOST = 2.0
#: Documents that one task settles at a time.
BLOCK = 10_000
NEAR = 1e-9


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(mix_source, source_size, target, n) from one row per source (mix_source, source_size, n).

    Targets are proportional to weight, but stop at ``most`` times the size;
    what is left over goes to the other sources by weight.
    """
    named = Window.orderBy(F.col("mix_source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (
        sizes.withColumn("place", F.row_number().over(named))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    # If all sources with smaller ratios stop at their limits, the others get `rate` words per unit of weight.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = sources.withColumn("rate", left / shared)
    fits = F.min(F.when(F.col("rate") <= F.col("ratio"), F.struct("ratio", "place", "rate"))).over(everything)
    return rated.withColumn("fit", fits).select(
        "mix_source", "source_size", "n", F.coalesce(F.least("limit", F.col("weight") * F.col("fit.rate")), "limit").alias("target")
    )


def _move(part: list[float], held: list[int], way: list[float], chance: random.Random) -> list[int]:
    """Moves the fractions of ``held`` along ``way`` or against it until one is whole; gives those still open."""
    up = min((1 - part[k]) / u if u > 0 else part[k] / -u for k, u in zip(held, way) if u)
    down = min(part[k] / u if u > 0 else (1 - part[k]) / -u for k, u in zip(held, way) if u)
    step = up if chance.random() * (up + down) < down else -down
    for k, u in zip(held, way):
        x = part[k] + step * u
        part[k] = 0.0 if x < NEAR else 1.0 if x > 1 - NEAR else x
    return [k for k in held if 0 < part[k] < 1]


def settle(part: list[float], size: list[float], chance: random.Random, land: bool) -> list[float]:
    """Fractions after the cube method's flight; with ``land`` all are 0 or 1, else two at most are open."""
    part, held = list(part), []
    for k in range(len(part)):
        if not 0 < part[k] < 1:
            continue
        held.append(k)
        if len(held) == 3:
            a, b, c = (size[k] for k in held)
            way = [c - b, a - c, b - a] if not a == b == c else [1.0, -1.0, 0.0]
            top = max(map(abs, way))
            held = _move(part, held, [u / top for u in way], chance)
    if land and len(held) == 2:
        a, b = (size[k] for k in held)
        top = max(a, b)
        held = _move(part, held, [b / top, -a / top] if top else [1.0, -1.0], chance)
    for k in held if land else ():
        part[k] = float(chance.random() < part[k])
    return part


def _flight(level: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("draw", "ascending"), ("words", "ascending"), ("mix_key", "ascending")])
        source, number, blocks = (block.column(c)[0].as_py() for c in ("mix_source", "block", "blocks"))
        part = settle(block.column("part").to_pylist(), block.column("words").to_pylist(), random.Random(f"{source}|{number}|{level}"), blocks == 1)
        return block.set_column(block.column_names.index("part"), "part", pa.array(part, pa.float64()))

    return run


def _numbered(rows: DataFrame, unit: list[str]) -> DataFrame:
    """``rows`` with ``mix_number``, 1, 2, ... within each unit.

    Every task numbers its own rows of a unit and adds the rows of earlier
    tasks, so that a unit of any size stays spread over the tasks.
    """
    rows = cut(rows.withColumn("mix_at", F.monotonically_increasing_id())).withColumn("mix_task", F.shiftright("mix_at", 33))
    held = [*unit, "mix_task"]
    earlier = Window.partitionBy(*unit).orderBy("mix_task").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*held).agg(F.count(F.lit(1)).alias("n")).select(
        *(F.col(c).alias(f"{c}_held") for c in held), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("mix_before")
    )
    own = F.row_number().over(Window.partitionBy(*held).orderBy("mix_at"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_held")) for c in held]
    return (
        rows.withColumn("mix_own", own).join(before, same).withColumn("mix_number", F.col("mix_before") + F.col("mix_own"))
        .drop("mix_at", "mix_task", "mix_own", "mix_before", *(f"{c}_held" for c in held))
    )


def copies(sized: DataFrame, key: str = "doc_id", source: str = "source", words: str = "words", **targets) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row."""
    sized = sized.drop("source_size", "target", "copies")
    units = cut(
        sized.groupBy(F.col(source).alias("mix_source"), F.col(key).alias("mix_key"), F.col(words).cast("long").alias("words"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    sizes = units.groupBy("mix_source").agg(F.sum(F.col("words") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("n"))
    goals = cut(source_targets(sizes, **targets))
    goal = goals.select(F.col("mix_source").alias("goal_source"), "source_size", "target", "n")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    open_ = (
        units.join(small(goal), F.col("mix_source").eqNullSafe(F.col("goal_source")))
        .withColumn("whole", F.floor(expected + NEAR))
        .withColumn("part", F.col("rows") * F.greatest(F.lit(0.0), expected - F.col("whole")))
        .withColumn("sure", F.floor(F.col("part") + NEAR))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("part") - F.col("sure")))
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("draw", F.xxhash64("mix_key", "words"))
        .withColumn("block", F.pmod("draw", "blocks"))
        .drop("goal_source", "n")
    )
    most = (goals.agg(F.max("n")).first()[0] or 0)
    settled, level = [], 0
    while True:
        blocks = -(-most // BLOCK)
        done = cut(open_.groupBy("mix_source", "block").applyInArrow(_flight(level), open_.schema))
        if blocks <= 1:
            settled.append(done)
            break
        closed = (F.col("part") == 0) | (F.col("part") == 1)
        settled.append(done.where(closed))
        # Each block left two open fractions at most.
        again = F.when(F.col("blocks") > 1, F.ceil(2 * F.col("blocks") / BLOCK)).otherwise(1)
        open_ = done.where(~closed).withColumn("blocks", again).withColumn("block", F.pmod("draw", "blocks"))
        most, level = 2 * blocks, level + 1
    taken = settled[0]
    for more in settled[1:]:
        taken = taken.union(more)
    taken = taken.select(
        "mix_source", "mix_key", F.col("words").alias("mix_words"), "source_size", "target",
        F.col("whole").alias("mix_whole"), (F.col("sure") + F.col("part")).alias("mix_more"), F.col("rows").alias("mix_rows"),
    )
    same = F.col(source).eqNullSafe(F.col("mix_source")) & F.col(key).eqNullSafe(F.col("mix_key")) & (F.col(words) == F.col("mix_words"))
    single, repeated = F.col("mix_rows") == 1, F.col("mix_rows") > 1
    out = sized.join(taken.where(single), same).withColumn("mix_number", F.lit(1).cast("long"))
    if not units.where("rows > 1").isEmpty():
        out = out.unionByName(_numbered(sized.join(taken.where(repeated), same), ["mix_source", "mix_key", "mix_words"]))
    # `mix_more` rows of a unit are taken once more than the others.
    more = (F.col("mix_number") <= F.col("mix_more")).cast("int")
    return out.withColumn("copies", (F.col("mix_whole") + more).cast("int")).drop(
        "mix_source", "mix_key", "mix_words", "mix_whole", "mix_more", "mix_rows", "mix_number"
    )


def word_count(text: str = "text") -> F.Column:
    """Words between white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, **targets) -> DataFrame:
    """The mix itself: every document as often as it is taken, numbered by ``copy``."""
    taken = copies(whole_rows(docs.drop("copy"), "doc_id", "source", word_count().alias("size")), words="size", **targets)
    return taken.where("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How often is each document taken so that every source meets its target?"""
    docs = table(spark, location, "documents").select("doc_id", "source", word_count().alias("size"))
    return copies(docs, words="size").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
