"""Finding benchmark passages in training documents.

The hashes of the benchmark's windows of ten words are sent to every task. A
document's words are first looked up in the benchmark's vocabulary; only where
enough known words follow each other are whole windows looked up by hash, and
those found are compared word by word. Windows that repeat are compared once,
so a long text of equal words takes no longer than any other.

A benchmark larger than ``BLOCK_BYTES`` is scanned for in blocks of that
size, one after the other, so the table sent to tasks stays bounded.

Null and empty texts have no words and are clean. Items without words match
nothing. Windows of an item without an id mark words, but name no item.
Repeated documents are searched alike, repeated items count as one, and very
long texts are searched whole. Other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import cut, letter_words, table, whole_rows

WINDOW = 10
#: Benchmark text whose windows are sent to every task at once.
BLOCK_BYTES = 32_000_000
#: An odd number that spreads word numbers over 64 bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"


class Windows:
    """The windows of a benchmark by length.

    Measured on random words, it takes ten times the bytes of the benchmark's
    text while it is made, and two to three times afterwards. ``items`` are
    (id, UTF-8 text) pairs.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], size: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.names: list[str | None] = []
        texts, lengths = [], []
        for name, text in items:
            words = letter_words(text)
            if words:
                self.names.append(name)
                texts.append(np.fromiter((self.ids.setdefault(w, len(self.ids)) for w in words), np.int32, len(words)))
                lengths.append(len(words))
        self.words = np.concatenate(texts) if texts else np.empty(0, np.int32)
        self.ends = np.cumsum(lengths, dtype=np.int64)
        left = np.repeat(self.ends, lengths) - np.arange(len(self.words))  # words up to the item's end
        first = np.repeat(np.minimum(lengths, size).astype(np.int64), lengths) if texts else left
        #: By window length, the different windows.
        self.by_size: dict[int, Distinct] = {}
        for n in sorted({min(k, size) for k in lengths}):
            starts = np.flatnonzero((first == n) & (left >= n))
            self.by_size[n] = Distinct(self.words, n, starts, np.searchsorted(self.ends, starts, side="right"))


class Distinct:
    """Different windows of one length in order of their hashes, each with the items that hold it.

    A window that repeats, in one item or in many, is kept and compared once.
    """

    def __init__(self, words: np.ndarray, size: int, starts: np.ndarray, items: np.ndarray):
        hashes = window_hashes(words, size)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts, items = hashes[order], starts[order], items[order]
        new = np.ones(len(starts), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        # Other words with the same hash are a window of their own.
        lead = starts[np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0))]
        new |= ~same_words(words, starts, words, lead, size)
        self.words, self.size = words, size
        self.hashes, self.starts = hashes[new], starts[new].astype(np.int32)
        pairs = np.unique((np.cumsum(new) - 1) << 32 | items)
        #: The items of window k are ``items[first[k] : first[k + 1]]``.
        self.items = (pairs & 0xFFFFFFFF).astype(np.int32)
        self.first = np.searchsorted(pairs >> 32, np.arange(len(self.starts) + 1)).astype(np.int32)

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Where windows start in the words ``ids`` of a document, and which items hold them."""
        own = window_hashes(ids, self.size)
        at = np.searchsorted(self.hashes, own)
        place = np.flatnonzero(self.hashes.take(at, mode="clip") == own)
        at, found, held = at[place], [], set()
        while len(place):
            same = same_words(ids, place, self.words, self.starts[at], self.size)
            found.append(place[same])
            for k in np.unique(at[same]).tolist():
                held.update(self.items[self.first[k] : self.first[k + 1]].tolist())
            # Windows with equal hashes follow each other.
            place, at = place[~same], at[~same] + 1
            more = self.hashes.take(at, mode="clip") == own[place]
            place, at = place[more & (at < len(self.hashes))], at[more & (at < len(self.hashes))]
        return np.sort(np.concatenate(found)) if found else place, held


def same_words(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from each place in ``a`` are those from the place in ``b``."""
    same = np.ones(len(at_a), bool)
    for k in range(size):
        same &= a[at_a + k] == b[at_b + k]
    return same


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` numbers in a row."""
    n = max(0, len(ids) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= MULTIPLIER
        out += ids[k : k + n].astype(np.uint64) + np.uint64(1)
    return out


class Scanner:
    """Finds the windows of a benchmark in the words of a document."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.run = re.compile(b"\x01{%d,}" % min(windows.by_size, default=1))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans covered by windows, merged and in order, and the items found."""
        known, spans, items = self.windows.ids, [], set()
        runs = [run.span() for run in self.run.finditer(bytes(map(known.__contains__, words)))]
        if not runs:
            return [], set()
        start = runs[0][0]
        # Unknown words between the runs get a number that no window holds.
        ids = np.fromiter(map(known.get, words[start : runs[-1][1]], repeat(-1)), np.int32)
        for size, windows in self.windows.by_size.items():
            places, held = windows.find(ids)
            spans += joined(places + start, size)
            items |= held
        names = {self.windows.names[k] for k in items}
        return merge(spans), names - {None}


def joined(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Spans covered by windows that start at ``starts``, in order."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.r_[0, gap + 1]].tolist(), (starts[np.r_[gap, len(starts) - 1]] + size).tolist()))


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scan(windows):
    @F.pandas_udf(FOUND)
    def scan(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(windows.value)
        for texts, spans, items in parts:
            rows = []
            for text, had, ids in zip(texts, spans, items):
                words = letter_words(text)
                found, new = scanner.find(words)
                before = [(s["start"], s["end"]) for s in had] if had is not None else []
                every = merge(found + before) if before else found
                rows.append((len(words), [{"start": s, "end": e} for s, e in every], sorted(new.union(ids if ids is not None else ()))))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``found``: number of words, spans of words found, and items found.

    ``benchmark`` has columns ``item_id`` and ``text``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = docs.withColumn("found", F.lit(None).cast(FOUND))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows((r.item, bytes(r.text)) for r in block))
        found = found.withColumn("found", _scan(windows)(F.col(text).cast("binary"), F.col("found.spans"), F.col("found.items")))
        if k + 1 < blocks:
            found = cut(found)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with their columns as they were."""
    found = find_benchmark(whole_rows(docs, "text"), benchmark)
    return found.where(F.size("found.spans") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items?"""
    docs = table(spark, location, "documents").select("doc_id", "text")
    found = find_benchmark(docs, table(spark, location, "benchmark"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
