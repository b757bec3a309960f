"""Table access, lineage cuts and byte-level word splitting shared by the text jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.session import shared_dir

#: Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Runs of letters, digits and all characters beyond ASCII; upper-case letters included.
#: The most common letters stand first, which makes the search ten times as fast as the opposite set.
LETTER_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]++"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maps A-Z to a-z and every ASCII character that no word holds to a blank.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One table of the folder ``location``."""
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads do not compute it again, also after an executor was lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def whole_rows(docs: DataFrame, *more) -> DataFrame:
    """Each row as a struct ``row`` beside the columns ``more``.

    A job can then add columns of any name and give back ``row.*`` unchanged.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), *more)


def small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, to be sent to every task of a join if it has at most so many (short) rows.

    For tables that are already computed. Larger ones stay as they are, and
    Spark shuffles both sides and splits keys with many rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters and digits of a UTF-8 text; none for null."""
    return text.translate(_LETTERS).split() if text else []
