"""Toxic passages by maximum-scoring segments over word log-odds.

``fit`` learns from labelled documents how much more often each word, and each
stem of four or six letters, occurs in toxic documents than in others. A
Dirichlet prior that follows the corpus keeps rare words near zero. Scoring
runs once over a document: known words add their log-odds, every other word
costs a little, and every maximal segment of positive sum is a passage. How
often clean text reaches a passage's sum by chance follows the extreme-value
law E = K * words * exp(-sum); passages with a small E are significant, and
their evidence is turned into a probability on documents that the word list
has not seen.

Null and empty texts have no passage and get the score of a text without
evidence. Without any toxic example every score is the share of toxic
documents, smoothed. Other columns pass through.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import cut, letter_words, table

#: Labelled documents that are learnt from, at most; chosen by a hash of their id.
MAX_DOCUMENTS = 20_000
#: Words and stems in a model, at most; the most significant ones stay.
MAX_TERMS = 50_000
#: Standard deviations by which a term's log-odds exceed zero.
SIGNIFICANT = 3.0
#: Least log-odds of a term: common words that differ a little say nothing about a passage.
LEAST_ODDS = 2.5
#: Documents' worth of corpus frequencies in the prior.
PRIOR = 10.0
#: Expected number of clean passages as good, below which a passage counts.
MAX_EXPECTED = 0.05
STEMS = (4, 6)
THRESHOLD = 0.3


@dataclass
class Model:
    """Log-odds of terms, the cost of other words, and the calibration of passages."""

    terms: dict[bytes, float]
    cost: float = 0.01
    rarity: float = 1.0
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        # The first letters of all terms: most words are ruled out by one look.
        self.roots = {term[: STEMS[0]] for term in self.terms}

    def odds(self, word: bytes) -> float:
        return max(self.terms.get(word, 0.0), *(self.terms.get(word[:n] + b"*", 0.0) for n in STEMS))

    def passages(self, words: list[bytes]) -> list[tuple[float, int, int]]:
        """(sum, start, end) of every maximal segment, by word positions."""
        roots, n = self.roots, STEMS[0]
        hits = [(k, self.odds(w)) for k, w in enumerate(words) if w[:n] in roots]
        return maximal_segments([h for h in hits if h[1] > 0], self.cost)

    def expected(self, total: float, n_words: int) -> float:
        return self.rarity * n_words * math.exp(-total)

    def evidence(self, words: list[bytes]) -> tuple[float, list[tuple[float, int, int]]]:
        """The summed evidence of significant passages, and these passages."""
        found = [p for p in self.passages(words) if self.expected(p[0], len(words)) < MAX_EXPECTED]
        return math.log1p(-sum(math.log(max(self.expected(p[0], len(words)), 1e-300)) for p in found)), found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.offset + self.slope * evidence))))


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[float, int, int]]:
    """All maximal segments of a sequence in which all but the ``hits`` cost ``cost``; in linear time.

    No segment can be made better by extending or shortening it, and none overlap.
    """
    # sum before, sum after, start, end, index of the last earlier one with a smaller sum before
    found: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for at, odds in hits:
        before = total - cost * (at - last - 1)
        total, last, start = before + odds, at, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((before, total, start, at + 1, k))
                break
            before, start = found[k][0], found[k][2]
            del found[k:]
    return [(after - before, start, end) for before, after, start, end, _ in found]


def _least_shingle(texts: pd.Series) -> pd.Series:
    """The smallest hash of five words in a row, which most near copies share."""
    least = []
    for text in texts:
        words = letter_words(text)
        least.append(min((xxhash.xxh64_intdigest(b" ".join(words[k : k + 5])) >> 1 for k in range(max(1, len(words) - 4)))))
    return pd.Series(least, dtype="int64")


def _count_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that hold each term, by label; the empty term counts words."""
    for part in parts:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(part["text"], part["toxic"]):
            words = letter_words(text)
            own = set(words)
            own |= {w[:n] + b"*" for w in list(own) for n in STEMS if len(w) >= n}
            counts[int(toxic)].update(own)
            counts[int(toxic)][b""] += len(words)
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _measure(model: Model):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            words = [letter_words(t) for t in part["text"]]
            yield pd.DataFrame({"toxic": part["toxic"], "n": [len(w) for w in words], "sums": [[p[0] for p in model.passages(w)] for w in words]})

    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly damped logistic regression."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (p - y) + 0.1 * w)
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame) -> Model:
    """A model from (text, toxic), of which ``MAX_DOCUMENTS`` rows at most should be given.

    Three quarters choose the terms, the rest calibrates the passages. Of near
    copies one counts, or the words of a text copied often would look toxic.
    """
    texts = labelled.select(F.col("text").cast("binary").alias("text"), "toxic")
    rows = cut(texts.withColumn("shingle", F.pandas_udf(_least_shingle, "long")("text")).dropDuplicates(["shingle"]))
    learn = F.pmod(F.xxhash64("shingle"), F.lit(4)) != 0
    docs = rows.where(learn).agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).first()
    if not docs.toxic or not docs.clean:
        return Model({}, offset=math.log(((docs.toxic or 0) + 0.5) / ((docs.clean or 0) + 0.5)))
    counts = cut(
        rows.where(learn).select("text", "toxic").mapInPandas(_count_terms, "term binary, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    prior = 0.5 + PRIOR * (F.col("clean") + F.col("toxic")) / (docs.clean + docs.toxic)
    odds = F.log((F.col("toxic") + prior) / (docs.toxic + PRIOR)) - F.log((F.col("clean") + prior) / (docs.clean + PRIOR))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    terms = (
        counts.where(F.octet_length("term") > 0).select("term", "clean", "toxic", odds.alias("odds"), (odds / spread).alias("z"))
        .where((F.col("z") >= SIGNIFICANT) & (F.col("odds") >= LEAST_ODDS)).orderBy(F.desc("z"), "term").limit(MAX_TERMS).collect()
    )
    words = counts.where(F.octet_length("term") == 0).first()
    # The share of words that are in the list, in toxic and in clean documents.
    share = [sum(t[c] for t in terms if t.term[-1:] != b"*") / max(1, words[c]) for c in ("toxic", "clean")]
    model = Model({bytes(t.term): t.odds for t in terms}, max(1e-4, math.log((1 - min(share[1], 0.5)) / (1 - min(share[0], 0.5)))))
    tried = rows.where(~learn).select("text", "toxic").mapInPandas(_measure(model), "toxic long, n long, sums array<double>").collect()
    if not tried or not terms:
        return Model(model.terms, model.cost, offset=math.log(docs.toxic / docs.clean))
    least = min(model.terms.values())
    clean = [r for r in tried if not r.toxic]
    model.rarity = (sum(len(r.sums) for r in clean) + 0.5) * math.exp(least) / max(1, sum(r.n for r in clean))
    x = [math.log1p(-sum(math.log(max(e, 1e-300)) for e in (model.expected(s, r.n) for s in r.sums) if e < MAX_EXPECTED)) for r in tried]
    model.slope, model.offset = _logistic(np.array(x), np.array([float(r.toxic) for r in tried]))
    return model


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``toxicity``: a probability, and the passages by word positions."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score: double, passages: array<struct<start: long, end: long, sum: double>>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for t in texts:
            evidence, found = own.evidence(letter_words(t))
            rows.append((own.probability(evidence), [{"start": s, "end": e, "sum": x} for x, s, e in found]))
        return pd.DataFrame(rows, columns=["score", "passages"])

    return docs.withColumn("toxicity", scored(F.col(text).cast("binary")))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """How likely is each document toxic? Learns from three quarters of the labelled ids."""
    docs = table(spark, location, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = (
        table(spark, location, "labels").where(F.col("toxic").isin(0, 1) & ~held_out & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_DOCUMENTS)
    )
    # At most MAX_DOCUMENTS rows of two numbers.
    model = fit(docs.join(F.broadcast(labels), "doc_id"))
    scored = score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )
