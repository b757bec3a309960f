"""Ranked search of documents by Block-Max MaxScore.

Documents are indexed in shards. A shard has one list per term, cut into
compressed blocks. Inside a shard, documents are numbered from the shortest to
the longest, so the documents of a block are about equally long, and the
block's highest term frequency with its least length bounds every score in it
closely.

For each query, a shard's lists are read from the highest bound down. Once the
lists left over cannot lift a document into the best ``k`` on their own, they
only add to documents already found: a document is dropped as soon as its
score with the block's bound and those of the lists after it falls short, and
only blocks that still hold a candidate are decompressed. Each task keeps the
best ``k`` of its shards, and Spark merges them.

Only terms that a query asks for are indexed; document counts and lengths
cover all documents. Queries are taken in blocks of ``QUERY_BYTES``, so what
is sent to tasks stays bounded.

Null and empty texts have no terms: as documents they count nowhere, as
queries they find nothing. Very long texts are counted whole. Repeated
documents are ranked one by one, those without an id last among equals; equal
query rows are asked once. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.llm.common import cut, letter_words, table

#: Hits per query.
K = 20
#: Documents in a shard, and postings in a compressed block.
SHARD, BLOCK = 16_384, 256
#: Query text whose terms are indexed and sent to every task at once.
QUERY_BYTES = 16_000_000
#: Stands for a missing document id; comes after all others.
NO_ID = np.iinfo(np.int64).max

_INDEX = pa.schema([
    ("term", pa.int32()), ("n", pa.int64()), ("words", pa.int64()), ("first", pa.list_(pa.int32())),
    ("most", pa.list_(pa.int64())), ("least", pa.list_(pa.int64())), ("data", pa.list_(pa.binary())),
])
_INDEX_SQL = "term int, n long, words long, first array<int>, most array<long>, least array<long>, data array<binary>"


def _pack(*columns: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate(columns).astype("<i8").tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i8").reshape(2, -1)


def shard_rows(ids: list[int], lengths: list[int], held: list[int], terms: list[int], counts: list[int]) -> list[dict]:
    """A shard's index: first its documents (term -1), then a row per term.

    ``held`` says how many of ``terms`` and ``counts`` belong to each document.
    """
    length = np.array(lengths, np.int64)
    order = np.argsort(length, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    own = _pack(np.array(ids, np.int64)[order], length[order])
    rows = [{"term": -1, "n": len(ids), "words": int(length.sum()), "first": [], "most": [], "least": [], "data": [own]}]
    term, tf, doc = np.array(terms, np.int64), np.array(counts, np.int64), np.repeat(place, held)
    by_term = np.lexsort((doc, term))
    term, tf, doc = term[by_term], tf[by_term], doc[by_term]
    length = length[order]
    starts = np.flatnonzero(np.diff(term, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(term)]):
        cuts = range(start, end, BLOCK)
        rows.append({
            "term": int(term[start]), "n": end - start, "words": 0, "first": doc[start:end:BLOCK].tolist(),
            "most": np.maximum.reduceat(tf[start:end], np.arange(0, end - start, BLOCK)).tolist(),
            "least": length[doc[start:end:BLOCK]].tolist(),
            "data": [_pack(doc[k : min(k + BLOCK, end)], tf[k : min(k + BLOCK, end)]) for k in cuts],
        })
    return rows


def _index(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value.get
        ids, lengths, held, terms, counts = shard = [], [], [], [], []

        def close() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pylist(shard_rows(*shard), schema=_INDEX)
            for column in shard:
                column.clear()
            return rows

        for batch in batches:
            for doc, text in zip(batch.column(0).fill_null(int(NO_ID)).to_pylist(), batch.column(1)):
                words = letter_words(text.as_py())
                if not words:
                    continue
                found = Counter(map(known, words))
                found.pop(None, None)
                ids.append(doc)
                lengths.append(len(words))
                held.append(len(found))
                terms.extend(found.keys())
                counts.extend(found.values())
                if len(ids) == SHARD:
                    yield close()
        if ids:
            yield close()

    return run


class Shard:
    """One shard, opened for searching; ``weights`` are those of the terms."""

    def __init__(self, rows: list[dict], weights: np.ndarray, documents: int, words: int):
        self.ids, length = _unpack(rows[0]["data"][0])
        self.slow = lambda n: 12 * (75 + (25 * n * documents) // words)
        self.norm = self.slow(length)
        self.lists = {r["term"]: r for r in rows[1:] if weights[r["term"]] > 0}
        for row in self.lists.values():
            row["first"] = np.array(row["first"], np.int64)
            row["bounds"] = weights[row["term"]] * self.part(np.array(row["most"]), self.slow(np.array(row["least"])))
            row["top"] = int(row["bounds"].max())
        self.weights = weights
        self.blocks: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def part(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * tf) // (1000 * tf + norm)

    def block(self, term: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of one block, decompressed once."""
        if (term, k) not in self.blocks:
            doc, tf = _unpack(self.lists[term]["data"][k])
            self.blocks[term, k] = doc, self.weights[term] * self.part(tf, self.norm[doc])
        return self.blocks[term, k]

    def search(self, query: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that can be among the best ``k``, if these score ``least`` already."""
        lists = sorted(((times * self.lists[t]["top"], t, times) for t, times in query.items() if t in self.lists), reverse=True)
        rest = np.cumsum([0, *(top for top, _, _ in reversed(lists))])[::-1].tolist()
        score = np.zeros(len(self.ids), np.int64)
        least = max(least, 1)

        def raised(found: np.ndarray) -> int:
            return max(least, int(np.partition(found, -k)[-k])) if len(found) >= k else least

        at = 0
        while at < len(lists) and rest[at] >= least:  # the essential lists
            _, term, times = lists[at]
            for b in range(len(self.lists[term]["data"])):
                doc, part = self.block(term, b)
                score[doc] += times * part
            at += 1
            least = raised(score)
        near = np.flatnonzero((score > 0) & (score + rest[at] >= least))
        for k_list in range(at, len(lists)):
            _, term, times = lists[k_list]
            row = self.lists[term]
            block = np.searchsorted(row["first"], near, side="right") - 1
            bound = np.where(block >= 0, times * row["bounds"][block], 0)
            stay = score[near] + bound + rest[k_list + 1] >= least
            near, block = near[stay], block[stay]
            for b in np.unique(block[block >= 0]).tolist():
                doc, part = self.block(term, b)
                own = near[block == b]
                at_doc = np.minimum(np.searchsorted(doc, own), len(doc) - 1)
                score[own] += np.where(doc[at_doc] == own, times * part[at_doc], 0)
            least = raised(score[near])
        near = near[score[near] >= least]
        return score[near], self.ids[near]


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, words = shared.value
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(queries)

        def use(rows: list[dict]) -> None:
            shard = Shard(rows, weights, documents, words)
            for q, query in enumerate(queries):
                score, ids = best[q]
                new = shard.search(query, k, int(score[-1]) if len(score) == k else 0)
                if len(new[0]):
                    score, ids = np.concatenate([score, new[0]]), np.concatenate([ids, new[1]])
                    first = np.lexsort((ids, -score))[:k]
                    best[q] = score[first], ids[first]

        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["term"] < 0 and rows:
                    use(rows)
                    rows = []
                rows.append(row)
        if rows:
            use(rows)
        sizes = [len(score) for score, _ in best]
        score, ids = (np.concatenate([b[side] for b in best]) if best else nothing for side in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=ids == NO_ID), pa.array(score)], names=["query", "doc_id", "score"]
        )

    return run


def _search_block(docs: DataFrame, asked: list, k: int) -> DataFrame:
    """(query, doc_id, score): the best ``k`` documents of every task for the texts ``asked``."""
    context = docs.sparkSession.sparkContext
    vocabulary: dict[bytes, int] = {}
    queries = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in letter_words(bytes(text))) for text in asked]
    index = cut(docs.mapInArrow(_index(context.broadcast(vocabulary)), _INDEX_SQL))
    held = {r.term: r for r in index.groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).collect()}
    documents, words = (held[-1].n, held[-1].words) if held else (0, 1)
    df = np.array([held[t].n if t in held else 0 for t in range(len(vocabulary))], np.float64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    return index.mapInArrow(_search(context.broadcast((queries, weights, documents, words)), k), "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = K, doc_id: str = "doc_id", text: str = "text", query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the best ``k`` documents for every row (item_id, text) of ``queries``."""
    docs = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    kind = queries.schema["item_id"].dataType
    asked = queries.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes + 1
    found = None
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        names = docs.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(block)], "query long, item_id string")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        hits = _search_block(docs, [r.text for r in block], k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        hits = hits.join(F.broadcast(names), "query").select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
        found = found.union(hits) if found else hits
    return found


def benchmark_sources(spark: SparkSession, location: str) -> DataFrame:
    """Which documents come closest to each benchmark item?"""
    return search(table(spark, location, "documents"), table(spark, location, "benchmark"))
