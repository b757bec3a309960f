"""A training corpus from raw documents: filter, deduplicate, decontaminate, mask, mix.

Each stage takes (spark, docs, location) and gives the documents that go on;
``location`` holds the other tables, such as the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.llm import decontamination, mixing, pii, quality, simhash
from chartledger.llm.common import table
from chartledger.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that fail the quality rules, or whose host does."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, location, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Masks personal data."""
    return pii.mask_personal(docs)


def source_mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Takes each document as often as its source's target asks; ``copy`` numbers repeats."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The corpus made from the documents in ``location``; every stage's result is kept in the shared folder."""
    docs = table(spark, location, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
