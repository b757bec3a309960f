"""Web archives (WARC) as a Spark data source.

``spark.read.format("warc").load(folder)`` gives a row per record. Files are
the partitions. Filters on the record type and on other header columns are
applied to the headers, and the body of a record that they rule out is skipped
unread, as are all bodies if the ``payload`` option is `false`. The payload of
an HTTP message is what follows its own head, that of any other record its
whole body; revisits have none. Headers are not compressed.

``df.write.format("warc").mode("append").save(folder)`` writes records with
the columns of ``SCHEMA``. URLs are kept as they are; a line break in one
becomes `%0A`. Repeated rows give repeated records, and a record of any length
is held in memory by itself. Only files that a finished job lists are read back, so
lost or repeated tasks leave no records.
"""

from __future__ import annotations

import gzip
import io
import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
# The WARC header of each column.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
COLUMNS = [*HEADERS, "payload"]
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n"
#: How a revisit says that its payload is that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads from this size on are stored once.
LEAST_SHARED = 100


def _value(text) -> str:
    """A header value. Line breaks would end it and are written as a URL holds them."""
    return str(text).replace("\r", "%0D").replace("\n", "%0A")


def record(row: dict, date: str) -> bytes:
    """One archive record, made at ``date``. Responses and revisits are HTTP messages, others bare content."""
    http = row["record_type"] in ("response", "revisit")
    body = row["payload"] or b""
    if http:
        body = HTTP_HEAD + (gzip.compress(body, 6, mtime=0) if row["payload"] is not None else b"")
    lines = [f"{header}: {_value(row[column])}" for column, header in HEADERS.items() if row[column] is not None]
    lines.append(f"WARC-Date: {date}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    kind = "application/http; msgtype=response" if http else "application/octet-stream"
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Type: {kind}", f"Content-Length: {len(body)}"])
    return head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def payload(body: bytes) -> bytes:
    """What an HTTP message carries, decoded."""
    head, _, content = body.partition(b"\r\n\r\n")
    return gzip.decompress(content) if content and b"content-encoding: gzip" in head.lower() else content


def records(file, wanted=lambda row: True, with_payload: bool = True) -> Iterator[tuple]:
    """Rows of the records in an open archive for which ``wanted`` holds, judged by their headers."""
    names = {header.lower(): column for column, header in HEADERS.items()}
    while line := file.readline():
        if not line.strip():
            continue
        row, length, http = dict.fromkeys(COLUMNS), 0, False
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip("\r\n").removeprefix(" ")
            if name == "content-length":
                length = int(value)
            elif name == "content-type":
                http = value.strip().lower().startswith("application/http")
            elif name in names:
                row[names[name]] = int(value) if names[name] == "payload_bytes" else value
        if not wanted(row):
            file.seek(length, 1)
            continue
        if with_payload and row["record_type"] != "revisit":
            body = file.read(length)
            row["payload"] = payload(body) if http else body
        else:
            file.seek(length, 1)
        yield tuple(row[c] for c in COLUMNS)


@dataclass
class ArchiveFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


#: The filters that headers can answer.
TESTS = {
    EqualTo: lambda value, f: value == f.value,
    In: lambda value, f: value in f.value,
    StringStartsWith: lambda value, f: value is not None and value.startswith(f.value),
    IsNotNull: lambda value, f: value is not None,
}


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload, self.filters = options["path"], str(options.get("payload", "true")).lower() != "false", []

    def pushFilters(self, filters):
        for f in filters:
            if type(f) in TESTS and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        files = [f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file]
        lists = [f for f in files if f.endswith(".files.json")]
        if lists:
            files = [f"{folder}/{name}" for each in lists for name in json.loads(store.open_input_stream(each).read())]
        return [ArchiveFile(f) for f in sorted(files) if f.endswith((".warc", ".warc.gz"))]

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(self.path)
        wanted = lambda row: all(TESTS[type(f)](row[f.attribute[0]], f) for f in self.filters)
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as file:
            yield from records(gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file, wanted, self.payload)


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        name, date = f"part-{uuid.uuid4().hex}.warc", time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record(row, date))
        return Written(name)

    def commit(self, messages):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.files.json") as out:
            out.write(json.dumps([m.path for m in messages if m]).encode())


class ArchiveSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ArchiveReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return ArchiveWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to a session and lets Spark hand filters to it."""
    spark.dataSource.register(ArchiveSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_archive(pages: DataFrame) -> DataFrame:
    """Archive records of pages (page_id, url, html); equal payloads are stored once.

    Of the pages that share a payload of ``LEAST_SHARED`` bytes or more, that
    with the smallest id holds it and the others refer to it. A null page is
    empty; pages that all lack an id each hold their own payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy(F.col("digest").alias("shared"))
        .agg(F.min("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1 and holder is not null")
    )
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    return rows.join(shared, F.col("digest") == F.col("shared"), "left").select(
        urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, urn("holder")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(archive: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url) of an archive of pages.

    Size and digest are measured where the record holds the payload; a revisit
    states those of the payload that it refers to.
    """
    page = lambda column: F.regexp_extract(column, "<urn:page:(.*)>", 1).try_cast("long")
    held = F.col("record_type") == "response"
    return archive.select(
        page("record_id").alias("page_id"),
        F.when(held, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(held, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )
