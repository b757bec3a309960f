"""Newest loaded period per market, grain and feed, kept current from the load stream.

The stream keeps one running count per (market, grain, feed, period) in
Spark's state store; the number of such keys is bounded by the calendar,
not by the number of loads. Each micro-batch sees the complete counts and
rewrites the small status table from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.sources.schemas import LOADS
from chartledger.sources.files import replace_partitions
from chartledger.streaming.common import read_stream, run

GROUP = ["country_id", "app_id", "grain", "feed"]
STATUS_SCHEMA = "country_id int, app_id int, feed string, latest int, n_loads bigint, grain string"


def latest_from_counts(counts: DataFrame) -> DataFrame:
    """Per group: the greatest period and its load count."""
    newest = counts.groupBy(*GROUP).agg(F.max(F.struct("period_key", "n")).alias("_m"))
    return newest.select(*GROUP, F.col("_m.period_key").alias("latest"), F.col("_m.n").alias("n_loads"))


def start_load_status(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Run the status stream from ``source`` (arriving load files) into ``output``."""
    loads = read_stream(spark, source, LOADS)
    counts = loads.groupBy(*GROUP, "period_key").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(latest_from_counts(batch), output, ["grain"])

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return run(writer, checkpoint, available_now)


def read_status(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(STATUS_SCHEMA).parquet(output).select(*GROUP, "latest", "n_loads")
