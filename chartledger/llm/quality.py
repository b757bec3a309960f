"""Quality rules per document, and a verdict on each host from how often its documents fail.

``measure`` counts what the rules need, ``host_rates`` aggregates failures by
host and shrinks each host's rate with a beta prior that is fitted to all
hosts, and ``judge`` joins the verdict on the host back to its documents. A
host with few documents is thereby judged mostly by what is usual, a large
one by its own record.

A document goes if it is too short or repeats passages. Symbols and repeated
lines leave room for doubt: up to half of what is allowed there is none, from
the limit on a document goes, and in between its host decides. The worse the
host, the less doubt its documents are given. If nearly all documents of a host
fail, the others go as well.

Null or empty texts have no words and fail. A null host is a host of its own.
Repeated rows are judged alike, very long texts are measured whole. Other columns pass through; added ones replace
those of the same name.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.common import cut, small, table, whole_rows

WINDOW = 5
MIN_WORDS = 10
#: Percent of the words that may stand in repeated windows.
MAX_REPEATED = 20
#: Symbols per word and share of repeated lines that a document may have.
MAX_SYMBOLS = 1.0
MAX_REPEATED_LINES = 0.5
#: A host goes when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.9

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that occur at least twice."""
    windows = list(zip(*(islice(words, k, None) for k in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def text_measures(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    text = text or b""
    words = text.split()
    blanks = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - blanks,
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measures(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(",")]
    return pd.DataFrame([text_measures(t) for t in texts], columns=names)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measured`` of counts, and ``base_failed``, ``doubt`` and ``failed``.

    ``base_failed``: too short, or passages repeat. ``doubt``: 0 to 1 by
    symbols and repeated lines. ``failed``: the first, or full doubt.
    """
    m = F.col("measured")
    base = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED * m.n_words)
    # 0 up to half of the limit, 1 above it.
    part = lambda n, limit: F.when(n > limit, 1.0).when(2 * n > limit, 2 * n / limit - 1).otherwise(0.0)
    doubt = F.greatest(part(m.n_symbols, MAX_SYMBOLS * m.n_words), part(m.n_dup_lines, MAX_REPEATED_LINES * m.n_lines))
    return (
        docs.withColumn("measured", F.pandas_udf(_measures, MEASURES)(F.col(text).cast("binary")))
        .withColumn("base_failed", base)
        .withColumn("doubt", doubt)
        .withColumn("failed", base | (F.col("doubt") == 1))
    )


def prior_weight(hosts: int, docs: float, squares: float, failed: float, between: float) -> float:
    """Documents that the prior weighs as much as.

    ``squares``: sum of squared host sizes; ``between``: sum of squared
    failures by host size.
    """
    if hosts < 2 or docs <= hosts:
        return 100.0
    among = (between - failed**2 / docs) / (hosts - 1)
    inside = (failed - between) / (docs - hosts)
    usual = (docs - squares / docs) / (hosts - 1)
    alike = (among - inside) / (among + (usual - 1) * inside) if among > inside else 0.0
    return min(100.0, max(1.0, 1 / alike - 1)) if alike > 0 else 100.0


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """(judged_host, n_docs, n_failed, rate): the failure rate of each host, shrunk to what is usual.

    The beta prior has the mean of all documents. Its weight follows from how
    much more the hosts differ than chance alone would make them (analysis of
    variance); it is that of 1 to 100 documents.
    """
    hosts = cut(
        measured.groupBy(F.col(host).alias("judged_host")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
        )
    )
    n, failed = F.col("n_docs").cast("double"), F.col("n_failed").cast("double")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("squares"),
        F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("between"),
    ).first()
    mean = sums.failed / sums.docs if sums.hosts else 0.0
    weight = prior_weight(*sums) if sums.hosts else 100.0
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``host_rate`` and ``kept``; false if the document fails or its host leaves it no doubt."""
    rates = host_rates(measured, host).select("judged_host", F.col("rate").alias("host_rate"))
    return (
        measured.drop("host_rate").join(small(rates), F.col(host).eqNullSafe(F.col("judged_host")), "left")
        .drop("judged_host")
        .withColumn("kept", ~F.col("failed") & (F.col("doubt") + F.col("host_rate") <= 1) & (F.col("host_rate") <= MAX_HOST_RATE))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    measured = measure(whole_rows(docs, "text", "source")).drop("text")
    return judge(measured).where("kept").select("row.*")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are worth training on, and the counts that say so?"""
    docs = table(spark, location, "documents")
    measured = cut(measure(docs).select("doc_id", "source", "measured", "base_failed", "doubt", "failed"))
    return judge(measured).select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "base_failed", "kept", "source", "host_rate",
    )
