"""Works that the catalogue holds several times under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.config import APP
from chartledger.operators.filters import matched_work
from chartledger.operators.groups import linked_groups
from chartledger.operators.joins import with_articles
from chartledger.operators.measures import measure, zero
from chartledger.plans.sqlfiles import sql_file
from chartledger.sources.warehouse import distinct_facts, read_warehouse, scan_sales


def plain(text: str) -> F.Column:
    """Lower-case text with single blanks; null where nothing is left."""
    words = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(words != "", words)


def duplicate_works(spark: SparkSession, location: str) -> DataFrame:
    """Which works are the same, by recording code or by artist and title, and what did each sell?"""
    wh = read_warehouse(spark, location)
    articles = wh.articles.where((F.col("app_id") == APP) & matched_work())
    named = F.array(plain("main_format"), plain("artist"), plain("title"))
    signs = F.array(F.array(plain("isrc")), named)
    shared = articles.select("work_id", F.explode(signs).alias("sign")).where(~F.exists("sign", lambda part: part.isNull()))
    groups = linked_groups(shared, "work_id", "sign")
    sizes = groups.withColumn("n_works", F.count(F.lit(1)).over(Window.partitionBy("group_id"))).where("n_works > 1")
    sold = distinct_facts(with_articles(scan_sales(wh, "W"), articles.join(sizes.select("work_id"), "work_id", "left_semi"), ["work_id"]))
    revenue = sold.groupBy("work_id").agg(measure(F.sum("revenue")).alias("revenue"))
    return sizes.join(revenue, "work_id", "left").select("work_id", "group_id", "n_works", F.coalesce("revenue", zero()).alias("revenue"))


SQL = {"duplicate_works": sql_file("duplicate_works")}
