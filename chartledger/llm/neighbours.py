"""Nearest vectors by inner product, with multi-index hashing of binary codes.

Codes come from rotations learned on a sample (iterative quantization), so
that vectors close in angle differ in few bits. A code is cut into ``TABLES``
substrings of 16 bits, and each substring is an index. A query looks into
every index under all values up to t bits from its own. By the pigeonhole
principle this retrieves every code within TABLES * (t + 1) - 1 bits, and most
of those further off. What is retrieved is ranked by its real inner product.

t grows from 0 until a vector as near as the k-th one found would have been
missed with a probability of at most ``MISS``. Near copies are found at once,
and vectors with no close neighbours are searched widely; with t at 16 nothing
can be missed.

Vectors are searched in blocks of ``BLOCK``, spread by the hash of their id;
all queries pass by every block, a batch at a time. Vectors of different
lengths are compared by adding one component that makes all equally long,
which turns the largest inner product into the smallest angle.

Vectors that are null, zero, or hold null or non-finite components take no
part, nor do those without an id or with another number of components than
most. Rows that repeat an id count as one candidate, as near as the nearest of
them, and never for their own id. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.llm.common import table

#: Neighbours per query.
K = 20
#: Substrings of a code, 16 bits each.
TABLES = 24
#: Chance that a neighbour as far as the last one found is missed.
MISS = 0.1
#: Vectors that the rotations are learned from; taken by the hash of their id.
SAMPLE = 10_000
#: Vectors indexed by one task at a time.
BLOCK = 32_768

_BITS = np.array([m.bit_count() for m in range(1 << 16)])
#: The 16-bit values with 0, 1, 2 ... bits set.
SHELLS = [np.flatnonzero(_BITS == t).astype(np.uint16) for t in range(17)]


_WAYS = np.array([comb(16, t) for t in range(17)], np.float64)


def missed(angle: float, t: int) -> float:
    """The chance that a vector at ``angle`` differs in over ``t`` bits in every substring."""
    p, over = angle / np.pi, np.arange(t + 1, 17)
    return float((_WAYS[over] * p**over * (1 - p) ** (16 - over)).sum()) ** TABLES


class Codes:
    """Rotations learned from a sample, and the codes that they give."""

    def __init__(self, sample: np.ndarray, longest: float, seed: int = 0, rounds: int = 10):
        self.longest = longest
        full = self.padded(sample)
        self.mean = full.mean(axis=0)
        centered = full - self.mean
        chance = np.random.default_rng(seed)
        _, _, axes = np.linalg.svd(centered, full_matrices=False)
        turns, bits = [], 0
        while bits < 16 * TABLES:
            part = axes[: 16 * TABLES].T
            turn, _ = np.linalg.qr(chance.normal(size=(part.shape[1], part.shape[1])))
            flat = centered @ part
            for _ in range(rounds):
                left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
                turn = (left @ right).T
            turns.append(part @ turn)
            bits += part.shape[1]
        self.planes = np.concatenate(turns, axis=1)[:, : 16 * TABLES]

    def padded(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the component that makes all ``longest``; queries get zero."""
        spare = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.concatenate([vectors, spare[:, None]], axis=1)

    def centered(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Directions from the sample's mean; queries are brought to the length of the others first."""
        if query:
            vectors = vectors * (self.longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        away = self.padded(vectors, query) - self.mean
        return away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)

    def codes(self, directions: np.ndarray) -> np.ndarray:
        """One row of ``TABLES`` 16-bit substrings per direction."""
        return np.packbits(directions @ self.planes > 0, axis=1).view(np.uint16)


class Block:
    """An index over some vectors: for every substring, the vectors under each value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        self.ids, self.vectors, self.coder = ids, vectors, codes
        self.directions = codes.centered(vectors)
        self.base = np.arange(TABLES, dtype=np.int64) << 16
        keys = (codes.codes(self.directions) + self.base).ravel()
        self.rows = (np.argsort(keys, kind="stable") // TABLES).astype(np.int32)
        self.starts = np.zeros((TABLES << 16) + 1, np.int64)
        np.cumsum(np.bincount(keys, minlength=TABLES << 16), out=self.starts[1:])

    def under(self, keys: np.ndarray) -> np.ndarray:
        """The vectors filed under any of ``keys``, with repeats."""
        start = self.starts[keys]
        held = self.starts[keys + 1] - start
        full = held > 0
        start, held = start[full], held[full]
        ends = np.cumsum(held)
        return self.rows[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + held, held)]

    def search(self, own: int, vector: np.ndarray, direction: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest ``k``."""
        fresh = self.ids != own
        near, score = np.empty(0, np.int64), np.empty(0)
        for t, shell in enumerate(SHELLS):
            hit = np.zeros(len(fresh), bool)
            hit[self.under(((code[:, None] ^ shell) + self.base[:, None]).ravel())] = True
            new = np.flatnonzero(hit & fresh)
            fresh[new] = False
            near, score = np.concatenate([near, new]), np.concatenate([score, np.einsum("ij,j->i", self.vectors.take(new, axis=0), vector)])
            if len(near) > k:
                # Ties with the last one go by id.
                last = np.partition(score, -k)[-k]
                near, score = near[score >= last], score[score >= last]
                first = np.lexsort((self.ids[near], -score))[:k]
                near, score = near[first], score[first]
            if len(near) == k:
                widest = np.arccos(np.clip((self.directions[near] @ direction).min(), -1, 1))
                if missed(widest, t) <= MISS:
                    break
        return self.ids[near], score


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, its vectors first, then the queries."""
        codes, block, now = shared.value, None, None
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            number, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
            change = np.flatnonzero(np.diff(number * 2 + asks)) + 1
            found = []
            for start, end in zip([0, *change], [*change, len(ids)]):
                if start == end:
                    continue
                vectors = _matrix(batch.column(3).slice(start, end - start))
                if number[start] != now:
                    now, held, block = number[start], [], None
                if not asks[start]:
                    held.append((ids[start:end], vectors))
                    continue
                if block is None:
                    block = Block(*map(np.concatenate, zip(*held)), codes) if held else None
                    held = []
                if block is None:
                    continue
                directions = codes.centered(vectors, query=True)
                for own, *query in zip(ids[start:end], vectors, directions, codes.codes(directions)):
                    near, score = block.search(own, *query, k)
                    found.append((np.full(len(near), own), near, score))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: F.Column, k: int = K, key: str = "vec_id", vector: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row for which ``queries`` holds."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    usual = sound.agg(F.mode(F.size("vector"))).first()[0] or 0
    sound = sound.where(F.size("vector") == usual)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = sound.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    learnt = [r.vector for r in sound.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    codes = Codes(np.array(learnt, np.float64).reshape(-1, usual), longest) if learnt else None
    blocks = max(1, -(-n // BLOCK))
    filed = sound.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("ask"), "id", "vector")
    asked = sound.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("ask"), "id", "vector")
    hits = (
        filed.union(asked).repartition("block").sortWithinPartitions("block", "ask")
        .mapInArrow(_search(vectors.sparkSession.sparkContext.broadcast(codes), k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Which vectors are nearest to every twentieth one?"""
    return nearest(table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
