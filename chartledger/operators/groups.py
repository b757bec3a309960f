"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.session import shared_dir


def linked_groups(members: DataFrame, thing: str, shares: str) -> DataFrame:
    """(``thing``, group_id) for all things that share a value of ``shares`` with others, also through others.

    ``group_id`` is the group's smallest thing. In each round every value takes
    the smallest group id of its things and gives it back to them, and ids then
    follow their own ids, so that long chains shrink by halves. Links are never
    expanded into pairs, however many things share a value. Every round is kept
    in the shared checkpoint folder.
    """
    shared_dir(members.sparkSession)
    members = members.select(F.col(thing).alias("thing"), F.col(shares).alias("value")).where("thing is not null and value is not null").distinct().checkpoint()
    groups = members.select("thing", F.col("thing").alias("group_id")).distinct()
    while True:
        least = members.join(groups, "thing").groupBy("value").agg(F.min("group_id").alias("group_id"))
        found = members.join(least, "value").groupBy("thing").agg(F.min("group_id").alias("group_id"))
        further = found.select(F.col("thing").alias("group_id"), F.col("group_id").alias("further"))
        new = found.join(further, "group_id", "left").select("thing", F.coalesce("further", "group_id").alias("group_id")).checkpoint()
        changed = new.join(groups.withColumnRenamed("group_id", "before"), "thing").where("group_id != before")
        if not changed.take(1):
            return new.withColumnRenamed("thing", thing)
        groups = new
