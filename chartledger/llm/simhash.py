"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Two fingerprints that differ in at most three bits
differ in at most one bit in one of their halves. Each half is therefore an
index: a fingerprint is filed under its half, and looked up under every value
one bit away. Only what meets under a value is compared in full.

Null and empty texts have fingerprint zero and are linked like any other.
Copies share a fingerprint and are never paired. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import cut, table, whole_rows
from chartledger.llm.components import component_roots

SHINGLE = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints under one value that a task compares at once; more are filed again, more finely.
GROUP = 2048
#: Pairs held in memory before they are reduced to links that span the same groups.
PAIRS = 2_000_000


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect what the links a-b connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for ends in (i, j, label[i], label[j]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def close_pairs(key: np.ndarray, print_: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints within ``MAX_DISTANCE`` that lie under one key.

    Rows are sorted by key. One of a pair must be filed under the key exactly;
    two that only look there are found under another key.
    """
    n = len(key)
    last = np.searchsorted(key, key, side="right")
    a, b, held = [], [], 0
    at, step = np.arange(n), 1
    while True:
        at = at[at + step < last[at]]
        if not len(at):
            break
        for part in np.array_split(at, len(at) // PAIRS + 1):
            to = part + step
            near = (exact[part] | exact[to]) & (np.bitwise_count(print_[part] ^ print_[to]) <= MAX_DISTANCE)
            a.append(print_[part[near]])
            b.append(print_[to[near]])
            held += len(a[-1])
            if held > PAIRS:
                x, y = spanning(np.concatenate(a), np.concatenate(b))
                a, b, held = [x], [y], 0
        step += 1
    if not held and not a:
        return print_[:0], print_[:0]
    return spanning(np.concatenate(a), np.concatenate(b))


_FOUND = "a long, b long, exact boolean, open boolean"


def _found(a, b, exact=None, open_=False) -> pa.RecordBatch:
    flags = np.full(len(a), open_)
    return pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(flags if exact is None else exact), pa.array(flags)],
        names=["a", "b", "exact", "open"],
    )


def _compare(limit: int | None):
    """Compares what lies under each key of a partition sorted by key.

    Gives links (a, b), and the rows (key, fingerprint) of a key with over
    ``limit`` rows unchanged and marked open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints, exact = (np.empty(0, t) for t in (np.int64, np.int64, bool))
        large = None  # the key whose rows are passed on
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            key, prints, exact = (np.concatenate(x) for x in zip((key, prints, exact), new))
            if not len(key):
                continue
            if large is not None:
                end = np.searchsorted(key, large, side="right")
                if end:
                    yield _found(key[:end], prints[:end], exact[:end], True)
                    key, prints, exact = key[end:], prints[end:], exact[end:]
                if not len(key):
                    continue
                large = None
            start = np.searchsorted(key, key[-1])
            yield from groups(key[:start], prints[:start], exact[:start])
            key, prints, exact = key[start:], prints[start:], exact[start:]
            if limit and len(key) > limit:
                large = key[0]
                yield _found(key, prints, exact, True)
                key, prints, exact = key[:0], prints[:0], exact[:0]
        yield from groups(key, prints, exact)

    def groups(key, prints, exact):
        if not len(key):
            return
        if limit:
            _, at, counts = np.unique(key, return_inverse=True, return_counts=True)
            over = counts[at] > limit
            if over.any():
                yield _found(key[over], prints[over], exact[over], True)
                key, prints, exact = key[~over], prints[~over], exact[~over]
        yield _found(*close_pairs(key, prints, exact))

    return run


def _probes(part: F.Column, bits: int) -> F.Column:
    """Masks under which a value of ``bits`` bits is filed (0) or looked up (one bit).

    Of two values one bit apart, one has an even number of ones; only that one
    looks for the other.
    """
    own, all_ = F.array(F.lit(0).cast("long")), F.array(*(F.lit(1 << k).cast("long") for k in range(bits)))
    return F.explode(F.when(F.bit_count(part) % 2 == 0, F.concat(own, all_)).otherwise(own))


def _sorted_by_key(df: DataFrame) -> DataFrame:
    return df.select("key", "print", "exact").repartition("key").sortWithinPartitions("key")


def near_links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all of the distinct fingerprints ``print`` within three bits.

    Values with many fingerprints are filed once more, by the quarters of the
    other half. At most 65,536 fingerprints can then be filed under a value,
    however many copies and near copies there are.
    """
    halves = []
    for side in (0, 1):
        half = F.shiftrightunsigned("print", 32 * side).bitwiseAND(0xFFFFFFFF)
        halves.append(
            prints.select("print", half.alias("half"), _probes(half, 32).alias("mask")).select(
                (F.col("half").bitwiseXOR(F.col("mask")) + (side << 32)).alias("key"), "print", (F.col("mask") == 0).alias("exact")
            )
        )
    found = cut(_sorted_by_key(halves[0].union(halves[1])).mapInArrow(_compare(GROUP), _FOUND))
    crowded = found.where("open").select(F.col("a").alias("home"), F.col("b").alias("print"), "exact")
    other = F.shiftrightunsigned("print", 32).bitwiseAND(0xFFFFFFFF)
    other = F.when(F.col("home") < (1 << 32), other).otherwise(F.col("print").bitwiseAND(0xFFFFFFFF))
    quarters = []
    for side in (0, 1):
        quarter = F.shiftrightunsigned(other, 16 * side).bitwiseAND(0xFFFF)
        quarters.append(
            crowded.select("home", "print", "exact", quarter.alias("quarter"), _probes(quarter, 16).alias("mask")).select(
                # home has 33 bits; side and quarter take 17 more
                (F.shiftleft("home", 17) + F.col("quarter").bitwiseXOR(F.col("mask")) + (side << 16)).alias("key"), "print", "exact",
            )
        )
    finer = _sorted_by_key(quarters[0].union(quarters[1])).mapInArrow(_compare(None), _FOUND)
    return found.where("not open").select("a", "b").union(finer.select("a", "b"))


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(print, key, row_hash, root, component): every row's fingerprint and group.

    ``root`` names the group; ``component`` is its smallest key, null if all
    keys there are null. ``row_hash`` tells rows with one key apart.
    """
    rows = cut(docs.select(F.col(key), F.xxhash64(*docs.columns).alias("row_hash"), F.pandas_udf(_fingerprints, "long")(F.col(text).cast("binary")).alias("print")))
    prints = cut(rows.groupBy("print").agg(F.min(key).alias("least")))
    roots = component_roots(near_links(prints.select("print")))
    nodes = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    least = nodes.groupBy("root").agg(F.min("least").alias("component"))
    return rows.join(nodes.join(least, "root").select("print", "root", "component"), "print")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id.

    Of rows that share that doc_id, the one with the smallest hash stays, and
    of rows that are equal in every column a single one.
    """
    groups = near_groups(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")).alias("first")
    stay = groups.groupBy("root").agg(first).select(F.col("first.row_hash").alias("stay"), F.col("first.doc_id").alias("stay_id"))
    hashed = whole_rows(docs, "doc_id", F.xxhash64(*docs.columns).alias("row_hash"))
    same = (F.col("row_hash") == F.col("stay")) & F.col("doc_id").eqNullSafe(F.col("stay_id"))
    return hashed.join(stay, same, "left_semi").dropDuplicates(["doc_id", "row_hash"]).select("row.*")


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_groups(table(spark, location, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
