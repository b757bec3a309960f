"""Per-day market and channel totals kept current as daily facts stream in.

Late rows update their own day; nothing is dropped for lateness, so there
is no watermark. Identical rows count once: each micro-batch stores its
rows under its batch id, and the totals of every day the batch touched are
recomputed from all stored rows of that day (distinct) and replace that
day's partition of the result. A replayed batch rewrites the same rows and
the same days, so the result is exact under at-least-once execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP
from chartledger.operators.measures import measure, zero
from chartledger.sources.schemas import FACTS
from chartledger.sources.files import replace_partitions
from chartledger.streaming.common import read_stream, run, store_batch, stored_rows

TOTALS_SCHEMA = "country_id int, channel_id int, units decimal(18,4), revenue decimal(18,4), rows bigint, period_key int"


def day_totals(rows: DataFrame) -> DataFrame:
    """Totals per (day, market, channel) over distinct rows of app 12."""
    rows = rows.where(F.col("app_id") == APP).dropDuplicates()
    return rows.groupBy("period_key", "country_id", "channel_id").agg(
        measure(F.sum("units")).alias("units"),
        measure(F.coalesce(F.sum(F.coalesce("revenue", zero())), zero())).alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def start_day_totals(
    spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True
):
    """Run the totals stream from ``source`` (arriving day-fact files) into ``root``."""
    facts = read_stream(spark, source, FACTS)
    raw_path, out_path = f"{root}/rows", f"{root}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, raw_path, batch_id)
        days = [r.period_key for r in batch.select("period_key").distinct().collect()]
        if not days:
            return
        stored = stored_rows(spark, raw_path, FACTS.fieldNames(), days)
        replace_partitions(day_totals(stored), out_path, ["period_key"])

    writer = facts.writeStream.foreachBatch(write)
    return run(writer, checkpoint, available_now)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/totals").select(
        "period_key", "country_id", "channel_id", "units", "revenue", "rows"
    )
