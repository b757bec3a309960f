"""Feed loads that had not arrived when the scheduled reports first needed them.

The stream keeps, for every period of a market, grain and feed, when it was
loaded first, and the newest moment seen. Their number is bounded by the
calendar. Each batch compares them with the loads that were owed by then. So a
load that comes late neither removes nor repeats its row, and a load that was
in time but whose event is read late is not reported in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.config import APP, CH
from chartledger.functions.calendar import date_to_day_key, day_key_to_date, is_valid_period_key, month_first_day
from chartledger.sources.schemas import LOADS
from chartledger.streaming.common import read_stream, run

FEED = ["country_id", "grain", "feed"]
OVERDUE = "country_id int, grain string, feed string, period_key int, due_at timestamp"


def at_hour(day: F.Column, hour) -> F.Column:
    """A full hour (UTC) of a day."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + hour * 3600)


def due_periods(first_loads: DataFrame, weeks: DataFrame, now: F.Column) -> DataFrame:
    """Every period that the feeds in ``first_loads`` owe up to ``now``, with its due time.

    Days are due at noon of the next day, months on the 6th of the next month
    at 20:00 (streams on the 10th at noon), weeks at 21:00 on the first Monday
    after their end (Switzerland: Thursday, its physical feed Wednesday 13:00).
    """
    feeds = first_loads.select(*FEED).distinct()
    start = first_loads.groupBy("grain").agg(F.min("period_key").alias("start"))
    today = F.to_date(F.timestamp_seconds(F.unix_seconds(now)))
    days = start.where("grain = 'T'").select("grain", F.explode(F.sequence(day_key_to_date("start"), F.greatest(day_key_to_date("start"), today))).alias("day"))
    days = days.select("grain", date_to_day_key("day").alias("period_key"), at_hour(F.date_add("day", 1), 12).alias("due_at"))
    first = month_first_day("start")
    months = start.where("grain = 'M'").select("grain", F.explode(F.sequence(first, F.greatest(first, today), F.expr("interval 1 month"))).alias("month"))
    streams, after = F.col("feed") == "S", F.add_months("month", 1)
    month_due = F.when(streams, at_hour(F.date_add(after, 9), 12)).otherwise(at_hour(F.date_add(after, 5), 20))
    months = feeds.join(F.broadcast(months), "grain").select(*FEED, (F.year("month") * 100 + F.month("month")).alias("period_key"), month_due.alias("due_at"))
    swiss, physical = F.col("country_id") == CH, F.col("feed") == "I"
    week_due = (
        F.when(swiss & physical, at_hour(F.next_day("end_date", "Wed"), 13)).when(swiss, at_hour(F.next_day("end_date", "Thu"), 21)).otherwise(at_hour(F.next_day("end_date", "Mon"), 21))
    )
    weeks = weeks.where(F.col("app_id") == APP).select("country_id", "period_key", "end_date")
    weeks = feeds.where("grain = 'W'").join(weeks, "country_id").select(*FEED, "period_key", week_due.alias("due_at"))
    return feeds.join(F.broadcast(days), "grain").select(*FEED, "period_key", "due_at").union(months).union(weeks).where(F.col("due_at") <= now)


def overdue_loads(first_loads: DataFrame, weeks: DataFrame) -> DataFrame:
    """Owed loads that were not there in time; ``first_loads`` has columns first_at and last_at per period."""
    newest = first_loads.agg(F.max("last_at")).first()[0]
    due = due_periods(first_loads, weeks, F.lit(newest).cast("timestamp")).alias("d")
    there = [F.col(f"d.{c}") == F.col(f"l.{c}") for c in (*FEED, "period_key")]
    return due.join(first_loads.alias("l"), [*there, F.col("l.first_at") <= F.col("d.due_at")], "left_anti")


def start_overdue_loads(spark: SparkSession, source: str, weeks: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Run the stream from ``source`` (arriving load files); ``weeks`` is the chart week calendar."""
    fits = F.lit(False)
    for grain in "TWM":
        fits = fits | ((F.col("grain") == grain) & is_valid_period_key(grain, F.col("period_key")))
    loads = read_stream(spark, source, LOADS).where((F.col("app_id") == APP) & fits)
    first = loads.groupBy(*FEED, "period_key").agg(F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Few files, written apart from the join: one task that ran all of its partitions would hold their memory together.
        overdue = overdue_loads(batch, weeks).repartition("country_id", "grain")
        overdue.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        batch.unpersist()

    return run(first.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def read_overdue(spark: SparkSession, output: str) -> DataFrame:
    """The overdue loads as the newest batch left them."""
    rows = spark.read.schema(f"{OVERDUE}, batch_id long").parquet(output)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == newest).drop("batch_id")
