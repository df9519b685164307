"""Web archives (WARC): write pages as records, read archives as a data source.

Writing is a plain text write whose line end is the end of a WARC record, so
any storage that Spark reaches will do and lost tasks are simply written
again.  Of pages with equal content the first is stored; the others become
revisit records that refer to it.

``spark.read.format("warc")`` reads the archives back: one partition for each
file, headers first.  Filters on header columns are decided from the headers,
and the content of records that fail them is skipped, not decoded.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from plugscope.llm.common import read_corpus, stored
from plugscope.session import new_work_dir

END = "\r\n\r\n"
RECORD = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column of the reader and the header it comes from.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
BATCH_BYTES = 8 << 20


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case Base32: forty hex digits, five at a time."""
    digest = F.sha1(content.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _repeats(rows: DataFrame, min_bytes: int) -> DataFrame:
    """(id, digest, first) of rows whose content an earlier id already has."""
    marks = stored(rows.where(F.col("size") >= min_bytes).select("id", "digest"), "warc-digests")
    firsts = marks.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = marks.join(firsts, "digest").where(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")))
    return stored(again.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "first").distinct(), "warc-repeats")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", content_col: str = "html",
                  min_bytes: int = 0, compression: str = "none") -> None:
    """Writes each row of ``pages`` as a response or revisit record below ``path``.

    Contents of at least ``min_bytes`` that occur again become revisits of the
    record with the least id.  Null content is empty.  Repeated rows are all
    written; rows without an id too, with an empty record number.
    """
    body = F.coalesce(F.col(f"`{content_col}`").cast("string"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.regexp_replace(F.col(f"`{url_col}`"), r"[\r\n]", "").alias("url"),
                        body.alias("body")).withColumns({"digest": base32_sha1(F.col("body")), "size": F.octet_length("body")})
    repeats = _repeats(rows, min_bytes)
    rows = rows.join(repeats, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    again = F.col("first").isNotNull()
    block = F.concat(http, F.when(again, "").otherwise(F.col("body")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def number(c: str) -> Column:
        return F.concat(F.lit(f"<{RECORD}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), number("id")), F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), number("first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    records = rows.withColumn("block", block).select(F.concat(lines, F.lit(END), "block").alias("value"))
    records.write.option("lineSep", END).option("compression", compression).text(path)


class WarcFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads the records of all files below a path; see :class:`WarcSource`."""

    def __init__(self, options: dict):
        # Hadoop's name for S3 is unknown to Arrow.
        self.path = re.sub("^s3[an]://", "s3://", options["path"])
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, frozenset | None]] = []

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.wanted.append((column, None))
            else:
                self.wanted.append((column, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))

    def partitions(self) -> list[WarcFile]:
        store, root = pa.fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        files = [info] if info.is_file else store.get_file_info(pa.fs.FileSelector(root, recursive=True))
        return [WarcFile(f.path) for f in files if f.is_file and f.size and f.base_name[0] not in "._"]

    def _passes(self, row: dict) -> bool:
        return all(row[c] is not None and (values is None or row[c] in values) for c, values in self.wanted)

    def records(self, source: io.BufferedIOBase) -> Iterator[dict]:
        """The wanted records of an open archive."""
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"not a WARC record: {line[:60]!r}")
                continue
            headers = _headers(source)
            row = {c: headers.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            size = int(headers["content-length"])
            if not self._passes(row):
                source.seek(size, io.SEEK_CUR)
                continue
            after = source.tell() + size
            row["payload_bytes"], row["payload"] = size, None
            if headers.get("content-type", "").startswith("application/http"):
                source.readline()
                http = _headers(source)
                row["payload_bytes"] = int(http.get("content-length", after - source.tell()))
            if self.with_payload and row["record_type"] != "revisit":
                row["payload"] = source.read(after - source.tell())
            source.seek(after)
            yield row

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        store, _ = pa.fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as raw:
            source = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
            rows, held = [], 0
            for row in self.records(source):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, ARROW)


def _headers(source: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


ARROW = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``, after :func:`register`.

    Option ``payload=false`` leaves all contents unread.  Revisit records have
    no payload; ``payload_bytes`` is the size of the content they stand for.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} STRING" for c in HEADERS) + ", payload_bytes BIGINT, payload BINARY"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as a web archive and reports its records as read back.

    Sizes and digests of stored pages are taken from the content read back.
    """
    path = new_work_dir(spark, "warc")
    write_archive(read_corpus(spark, root, "pages"), path)
    register(spark)
    records = spark.read.format("warc").load(path)
    own = F.col("payload").isNotNull()

    def number(c: str) -> Column:
        return F.expr(f"try_cast(substring({c}, {len(RECORD) + 1}) AS BIGINT)")

    return records.select(
        number("record_id").alias("page_id"),
        F.when(own, F.length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(own, base32_sha1(F.col("payload"))).otherwise(F.substring("payload_digest", 6, 32)).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
