"""WARC archives: writing pages, reading captures back, and one capture history over all archives.

Each archive yields a run of captures sorted by URL key, time and record. The
runs are dealt out by ranges of that order, and every range merges its part of
the runs with a loser tree, so the result is ordered over all archives.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderyard.llm.storage import stored
from orderyard.sources.inputs import read_table
from orderyard.sources.store import shared_work_dir

CRLF = "\r\n"
RECORDS_PER_ARCHIVE = 5_000
#: Payloads shorter than this are always stored whole.
MIN_REVISIT_BYTES = 0
CAPTURES = ("archive string, place long, url_key string, captured_at string, record long, url string, "
            "record_type string, refers_to long, payload_digest string, payload_bytes long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 40 bits at a time, with digits 0-9A-V renamed to A-Z2-7."""
    digest = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[x for name, value in fields for x in (F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))])


def write_archives(pages: DataFrame, captured_at: datetime | None = None, key: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Write one record per page into gzipped WARC files in the shared folder; returns their folder.

    Of pages with equal payloads the one with the smallest key is a response;
    the others are revisits that name it and leave the payload out. Null pages
    are empty payloads, null URLs empty strings; control characters in URLs are
    left out. Rows with null keys are responses if their whole group has none.
    """
    spark = pages.sparkSession
    moment = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        F.col(key).cast("long").alias("record"), F.coalesce(F.col(html), F.lit("")).alias("payload"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x1F\x7F]", "").alias("url")
    ).withColumn("digest", base32_sha1(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    first = stored(payloads.groupBy("digest", "bytes").agg(F.min("record").alias("first")), "payload-firsts")
    revisit = (F.col("bytes") >= min_revisit_bytes) & F.coalesce(F.col("record") != F.col("first"), F.col("first").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _header(
        ("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("bytes"))), F.lit(CRLF))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header(("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.col("record"))),
                ("WARC-Date", F.lit(moment)), ("WARC-Target-URI", F.col("url")),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        F.when(revisit, _header(
            ("WARC-Refers-To", name(F.col("first"))),
            ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        _header(("Content-Type", F.lit("application/http; msgtype=response")),
                ("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes")))))
    record = F.concat(head, F.lit(CRLF), http, F.when(revisit, "").otherwise(F.col("payload")))
    folder = f"{shared_work_dir(spark)}/archives-{uuid4().hex}"
    # A record ends with two line ends, so archives are text files with that separator.
    (payloads.join(first, ["digest", "bytes"]).select(record.alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))
    return folder


def url_key(url: str) -> str:
    """The URL in sorting order: host labels from the top domain down, then path and query, without scheme."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split(CRLF)[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(data: io.BufferedIOBase) -> Iterator[dict]:
    """The captures of one unpacked archive, record by record; payloads are hashed as they were read."""
    place = 0
    while line := data.readline():
        head = [line]
        while (line := data.readline()) not in (b"\r\n", b""):
            head.append(line)
        fields = _fields(b"".join(head))
        block = data.read(int(fields["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have its digest")
        yield {"place": place, "url": fields["warc-target-uri"], "url_key": url_key(fields["warc-target-uri"]),
               "captured_at": fields["warc-date"], "record": _page(fields["warc-record-id"]),
               "record_type": fields["warc-type"], "payload_digest": digest,
               "refers_to": _page(fields["warc-refers-to"]) if revisit else None,
               "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload)}
        place += sum(map(len, head)) + 2 + len(block) + len(data.read(4))


def capture_order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["record"] is None, capture["record"] or 0


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in a folder, each archive's rows in capture order."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                with gzip.open(io.BytesIO(content.as_py())) as data:
                    run = sorted(read_records(io.BufferedReader(data)), key=capture_order)
                rows = [{"archive": path.as_py(), **capture} for capture in run]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_CAPTURES)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(runs, CAPTURES)


_ARROW_TYPES = {"string": pa.string(), "long": pa.int64()}
_ARROW_CAPTURES = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, CAPTURES.split(", "))])


def merge_sorted(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path, one comparison a level."""
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]
    losers: list[int | None] = [None] * len(runs)

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    winner = 0
    for leaf in range(len(runs)):
        node, player = (leaf + len(runs)) // 2, leaf
        while node and losers[node] is not None:
            if wins(losers[node], player):
                losers[node], player = player, losers[node]
            node //= 2
        if node:
            losers[node] = player  # waits for the other side
        else:
            winner = player
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        node = (winner + len(runs)) // 2
        while node:
            if wins(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_captures(runs: DataFrame) -> DataFrame:
    """Captures of all runs in one order: URL key, time, record."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches, schema=_ARROW_CAPTURES)
        by_run: dict[str, list[tuple]] = {}
        keys = part.select(["url_key", "captured_at", "record", "archive"]).to_pylist()
        for row, capture in enumerate(keys):
            by_run.setdefault(capture["archive"], []).append((*capture_order(capture), row))
        order = [item[-1] for item in merge_sorted(list(by_run.values()))]
        yield from part.take(pa.array(order, pa.int64())).to_batches(max_chunksize=10_000)

    order = ["url_key", "captured_at", F.col("record").asc_nulls_last()]
    # The exchange mixes the runs; the sort puts each back together, in its own order.
    return stored(runs, "capture-runs").repartitionByRange(*order).sortWithinPartitions("archive", *order).mapInArrow(
        merge, CAPTURES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list every capture in URL order."""
    captures = merge_captures(read_runs(spark, write_archives(read_table(spark, folder, "pages"))))
    return captures.select(F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                           "url_key", "captured_at")
