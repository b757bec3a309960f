"""Which recipient may see which figures.

Ownership is a small configuration table (recipient, key kind, code). A
recipient owns an article when the article's firm code or display code
equals one of its codes of that kind, after trimming the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.operators.joins import small


def owned_codes(ownership: DataFrame, key_kind: str) -> DataFrame:
    """Distinct (recipient, code) pairs of one key kind; repeats add nothing."""
    return (
        ownership.where(F.col("key_kind") == key_kind)
        .select("recipient", F.trim(F.col("code")).alias("_owned_code"))
        .distinct()
    )


def code_column(key_kind: str):
    """The article column a key kind refers to, as text."""
    return F.col("firm_code").cast("string") if key_kind == "firm" else F.col("display_code")


def own_rows(df: DataFrame, ownership: DataFrame, key_kind: str) -> DataFrame:
    """One row per recipient and owned row of ``df`` (row-level entitlement)."""
    codes = small(owned_codes(ownership, key_kind))
    return df.join(codes, code_column(key_kind) == F.col("_owned_code"), "inner").drop("_owned_code")


def fan_out(df: DataFrame, ownership: DataFrame, key_kind: str) -> DataFrame:
    """Repeat every row once per recipient and flag the rows it owns.

    Every recipient gets the whole report, so its rows meet the whole
    recipient list; the ownership flag is an equi-join on (recipient, code).
    """
    out = df.crossJoin(small(ownership.select("recipient").distinct()))
    codes = small(owned_codes(ownership, key_kind)).withColumn("_owned", F.lit(True))
    codes = codes.withColumnRenamed("recipient", "_owner")
    out = out.join(
        codes,
        (F.col("recipient") == F.col("_owner")) & (code_column(key_kind) == F.col("_owned_code")),
        "left",
    )
    return out.withColumn("owned", F.coalesce(F.col("_owned"), F.lit(False))).drop(
        "_owner", "_owned_code", "_owned"
    )


def mask_unless(value, visible) -> "F.Column":
    """``value`` where ``visible``, else 0."""
    return F.when(visible, F.col(value) if isinstance(value, str) else value).otherwise(F.lit(0)).cast("decimal(18,4)")
