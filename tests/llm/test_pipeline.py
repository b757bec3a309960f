"""The whole corpus pipeline on a small folder, and every text job on tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from chartledger.llm import chat, decontamination, licenses, mixing, pii, quality, simhash, toxicity, urls, warc

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def prose(name, n=60):
    """Made-up words that no other text holds."""
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture
def folder(spark, make_docs, odd_rows, tmp_path):
    """A folder with documents of every kind and a benchmark of one passage."""
    rows = [*odd_rows, (10, prose("copied"), "a"), (11, prose("copied"), "b"), (12, prose("leaky") + " " + PASSAGE, "a")]
    rows += [(13, prose("mail") + " write to someone@example.org", "b"), (14, "too short", "a"), (None, prose("nameless"), None)]
    rows += [(k, prose(f"clean{k}x"), "ab"[k % 2]) for k in range(100, 140)]
    docs = make_docs(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), docs


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    location, docs = folder
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        given, docs = docs, stage(spark, docs, location)
        assert docs.columns == given.columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {None, *range(100, 140)}  # the very long text repeats itself
    assert kept == [clean | {10, 11, 12, 13}, clean | {10, 12, 13}, clean | {10, 13}, clean | {10, 13}]
    assert docs.where("doc_id = 13").first().text.endswith("write to [EMAIL]")
    mixed = corpus_pipeline.run(spark, location)
    assert {r.doc_id for r in mixed.collect()} <= clean | {10, 13}
    words = lambda df: sum(len(r.text.split()) for r in df.select("text").collect())
    assert words(mixed) == pytest.approx(1.5 * words(docs), abs=200)


def test_pipeline_of_nothing_gives_nothing(spark, folder):
    location, docs = folder
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), location).collect() == []


def test_jobs_on_tables_without_rows(spark, make_docs, tmp_path):
    docs = make_docs([])
    assert licenses.find_licenses(docs).collect() == []
    assert pii.find_personal(docs).collect() == []
    assert simhash.near_groups(docs).collect() == []
    assert quality.judge(quality.measure(docs)).collect() == []
    assert mixing.mix(docs).collect() == []
    assert decontamination.find_benchmark(docs, docs.selectExpr("doc_id as item_id", "text")).collect() == []
    model = toxicity.fit(docs.selectExpr("text", "0 as toxic"))
    assert toxicity.score(docs, model).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_urls(pages, urls.rules_table(spark)).collect() == []
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(turns).collect() == []
    warc.register(spark)
    warc.page_archive(pages).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert warc.archived_pages(spark.read.format("warc").load(str(tmp_path / "none"))).collect() == []
