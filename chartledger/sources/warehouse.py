"""Opening the warehouse and scanning its fact tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartledger.sources.schemas import FACT_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Return ``df`` restricted to ``schema``'s columns, or raise.

    Only names and data types are compared; nullability is not, since
    Parquet writers mark every column nullable.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Read one Parquet table and check it against its declared schema."""
    return check_schema(spark.read.parquet(path), schema, name)


CATALOG_PREFIX = "catalog:"


@dataclass
class Warehouse:
    """The star-schema tables of one warehouse location.

    ``location`` is a folder holding ``<table>.parquet``, or
    ``catalog:<database>`` for tables registered in the session catalog
    (``catalog:`` alone reads the current database and temporary views).
    Tables are opened on first use; a table is a lazy DataFrame, so a report
    reads only the columns and row groups its plan needs.
    """

    spark: SparkSession
    location: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.location.startswith(CATALOG_PREFIX):
                database = self.location[len(CATALOG_PREFIX):]
                qualified = f"{database}.{name}" if database else name
                self._cache[name] = check_schema(self.spark.table(qualified), TABLES[name], name)
            else:
                path = os.path.join(self.location, f"{name}.parquet")
                self._cache[name] = read_table(self.spark, path, TABLES[name], name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    def facts(self, grain: str) -> DataFrame:
        """The fact table of a grain: ``T`` day, ``W`` chart week, ``M`` month."""
        return self.table(FACT_TABLES[grain])


def read_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open the warehouse stored as ``<location>/<table>.parquet``."""
    return Warehouse(spark, location)


def scan_sales(
    wh: Warehouse,
    grain: str,
    country=None,
    first: int | None = None,
    last: int | None = None,
    channels=None,
    app: int | None = 12,
) -> DataFrame:
    """Fact rows of one grain, restricted to a market, period range and channels.

    The predicates are plain column comparisons, so Spark pushes them into the
    Parquet scan (row-group statistics, and partition pruning when the facts
    are stored partitioned by period).
    """
    df = wh.facts(grain)
    cond = F.lit(True)
    if country is not None:
        countries = country if isinstance(country, (list, tuple, set)) else [country]
        cond = cond & F.col("country_id").isin(list(countries))
    if app is not None:
        cond = cond & (F.col("app_id") == app)
    if first is not None:
        cond = cond & (F.col("period_key") >= first)
    if last is not None:
        cond = cond & (F.col("period_key") <= last)
    if channels is not None:
        cond = cond & F.col("channel_id").isin(list(channels))
    return df.where(cond)


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Count identical fact rows once.

    About one row in a hundred arrives twice. The de-duplication shuffles on
    the hash of every column, so a hot article spreads over all partitions.
    """
    return facts.dropDuplicates()


def with_revenue_zero(facts: DataFrame) -> DataFrame:
    """Null revenue counts as 0 in every sum."""
    return facts.withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,4)")))


def clean_facts(wh: Warehouse, grain: str, **scan) -> DataFrame:
    """Scan, de-duplicate and zero-fill revenue: the input of every report."""
    return with_revenue_zero(distinct_facts(scan_sales(wh, grain, **scan)))
