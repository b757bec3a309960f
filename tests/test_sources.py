"""Opening the warehouse: declared schemas, catalog tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartledger.plans import rankings
from chartledger.sources.warehouse import SchemaMismatch, check_schema, read_warehouse
from chartledger.sources.schemas import FACTS


def test_catalog_tables_give_the_same_report_as_files(spark, sf001):
    wh_files = read_warehouse(spark, sf001)
    for name in ("articles", "retailers", "week_facts", "loads", "ownership"):
        wh_files.table(name).createOrReplaceTempView(name)
    week = rankings.newest(wh_files, "W", 1054, ["D"])
    a = rankings.product_ranking(wh_files, rankings.WEEK_DE, week).collect()
    b = rankings.product_ranking(read_warehouse(spark, "catalog:"), rankings.WEEK_DE, week).collect()
    assert sorted(a) == sorted(b)


def test_a_mistyped_or_missing_column_fails_on_read(spark, sf001):
    facts = read_warehouse(spark, sf001).week_facts
    with pytest.raises(SchemaMismatch, match="units"):
        check_schema(facts.withColumn("units", F.col("units").cast("string")), FACTS, "week_facts")
    with pytest.raises(SchemaMismatch, match="missing column revenue"):
        check_schema(facts.drop("revenue"), FACTS, "week_facts")
