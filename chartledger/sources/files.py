"""Delivery files: rendered lines written byte-exactly, one ordered file per delivery.

A delivery is a set of rendered lines (``line_no``, ``line``) tagged with the
columns that name its file (recipient, report, period, ...). Lines are
written with Spark's CSV writer over a single string column, with quoting,
escaping and whitespace trimming switched off, so every byte of a line is
kept; the writer's ``encoding`` option gives Latin-1 files. Each delivery is
shuffled into one task and sorted by line number there, so deliveries are
written in parallel and each lands in one ordered file in its own folder
(``<path>/<col>=<value>/...``).
"""

from __future__ import annotations

import glob
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"

# Separator and quote character handed to the CSV writer; lines never
# contain them (control characters are turned into spaces before writing).
_UNUSED_SEP = "\u0001"
_NO_QUOTE = "\u0000"


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_lines(
    lines: DataFrame,
    path: str,
    by=(),
    encoding: str = UTF8,
    crlf: bool = False,
    mode: str = "overwrite",
    compression: str | None = None,
) -> None:
    """Write rendered lines, one ordered file per combination of ``by``.

    With ``crlf`` each line ends in CR LF, otherwise LF. An overwrite
    replaces only the delivery folders present in ``lines`` (dynamic
    partition overwrite), so rerunning one period leaves the others alone;
    without ``by`` the target must not exist yet.
    """
    by = list(by)
    if not by and mode == "overwrite":
        mode = "errorifexists"
    text = F.regexp_replace(F.col("line"), "[\u0000\u0001]", " ")
    out = lines.select(*by, "line_no", text.alias("line"))
    out = out.repartition(*by) if by else out.repartition(1)
    out = out.sortWithinPartitions(*by, "line_no").drop("line_no")
    writer = (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", _UNUSED_SEP)
        .option("quote", _NO_QUOTE)
        .option("escapeQuotes", "false")
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("encoding", encoding)
        .option("lineSep", "\r\n" if crlf else "\n")
    )
    if compression:
        writer = writer.option("compression", compression)
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)


def delivered_files(path: str) -> list[str]:
    """The data files under a delivery folder, in path order."""
    return sorted(
        p for p in glob.glob(os.path.join(path, "**", "part-*"), recursive=True) if os.path.isfile(p)
    )


def read_lines(spark, path: str, encoding: str = UTF8) -> DataFrame:
    """Read delivered lines back (one string column ``line``), for checks."""
    return spark.read.option("encoding", encoding).option("lineSep", "\n").text(path)


def replace_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present in ``df``.

    Partitions the write does not touch, and anything else under ``path``,
    stay as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


# The delivery archive ------------------------------------------------------------

# Lines of one delivery that are archived in one file.
LINES_PER_FILE = 1_000_000

ARCHIVE_KEYS = ["report", "country_id", "grain", "recipient", "period_key"]


def archive_lines(lines: DataFrame, path: str, compression: str = "zstd") -> None:
    """Keep delivered lines per report, market, grain, recipient and period.

    ``lines`` holds ``ARCHIVE_KEYS`` plus ``line_no`` and ``line``. The write
    replaces only the partitions present in ``lines`` (dynamic partition
    overwrite), so a rerun of one period leaves every other period as it
    was; a run that fails before its commit leaves the previous lines in
    place. Files are compressed, and a long file's lines are spread over
    several tasks, each with a range of line numbers.
    """
    stretch = F.floor(F.col("line_no") / LINES_PER_FILE)
    out = lines.select(*ARCHIVE_KEYS, "line_no", "line").repartition(*ARCHIVE_KEYS, stretch)
    out = out.sortWithinPartitions(*ARCHIVE_KEYS, "line_no")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .partitionBy(*ARCHIVE_KEYS)
        .parquet(path)
    )


def read_archive(spark, path: str) -> DataFrame:
    """The archived lines, with their partition columns."""
    schema = "line_no int, line string, report string, country_id int, grain string, recipient string, period_key int"
    return spark.read.schema(schema).parquet(path).select(*ARCHIVE_KEYS, "line_no", "line")


# Delivery progress ---------------------------------------------------------------

MARKS = "report string, country_id int, grain string, period_key int, chosen boolean, delivered_at timestamp"


def record_delivered(spark, path: str, report: str, country_id: int, grain: str, period_key, chosen: bool = False) -> None:
    """Append delivery marks (one period or a list); call only after every write succeeded.

    ``chosen`` marks periods that someone asked for, out of the usual order.
    """
    periods = period_key if isinstance(period_key, (list, tuple)) else [period_key]
    mark = spark.createDataFrame(
        [(report, country_id, grain, int(p), chosen) for p in periods],
        "report string, country_id int, grain string, period_key int, chosen boolean",
    ).withColumn("delivered_at", F.current_timestamp())
    mark.write.mode("append").parquet(path)


def _marks(spark, path: str, report: str, country_id: int, grain: str) -> DataFrame:
    """The delivery marks of a report, market and grain; none if nothing was delivered yet."""
    try:
        marks = spark.read.schema(MARKS).parquet(path)
        marks.limit(1).collect()
    except AnalysisException as error:
        if not missing_path(error):
            raise
        marks = spark.createDataFrame([], MARKS)
    return marks.where((F.col("report") == report) & (F.col("country_id") == country_id) & (F.col("grain") == grain))


def delivered_mark(spark, path: str, report: str, country_id: int, grain: str) -> int | None:
    """The newest period delivered for a report, market and grain (None if never)."""
    return _marks(spark, path, report, country_id, grain).agg(F.max("period_key")).first()[0]


def delivered_in_turn(spark, path: str, report: str, country_id: int, grain: str) -> tuple[int | None, set[int]]:
    """The newest period delivered in the usual order, and the chosen ones delivered beyond it.

    A chosen period does not hide older ones that are still owed.
    """
    marks = _marks(spark, path, report, country_id, grain)
    in_turn = ~F.coalesce("chosen", F.lit(False))
    mark = marks.where(in_turn).agg(F.max("period_key")).first()[0]
    beyond = marks.where(F.col("period_key") > (mark or 0)).select("period_key").distinct()
    return mark, {r.period_key for r in beyond.collect()}
