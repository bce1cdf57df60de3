"""WARC archives of web pages, and a globally ordered index of their captures.

Pages are written as compressed WARC files of bounded length. A payload that an
earlier page already has is written as a revisit: headers only, with a reference.
Each archive is then read on its own and gives one run of captures sorted by URL
key and time. The runs are cut at common bounds, and each range between two
bounds is merged from its pieces of all runs.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmart.llm.loser_tree import merge_runs
from shipmart.llm.storage import new_folder, steady_sample, store

#: Shorter payloads are always written out.
LEAST_SHARED_BYTES = 100
#: Most records of an archive, and most payload bytes unless one page alone has more.
FILE_RECORDS = 5_000
FILE_BYTES = 1 << 28
#: Captures that one range of the index should hold, and pages whose keys set the bounds.
RANGE_CAPTURES = 50_000
BOUND_PAGES = 4_096
CAPTURED_AT = "1970-01-01T00:00:00Z"

_CAPTURE = [("url_key", "string"), ("captured_at", "string"), ("page_id", "long"), ("url", "string"), ("record_type", "string"), ("refers_to", "long"),
            ("payload_bytes", "long"), ("payload_digest", "string"), ("file", "string"), ("offset", "long")]
_NAMES = [name for name, _ in _CAPTURE]
_FIELDS = ", ".join(f"{name}: {kind}" for name, kind in _CAPTURE)


def url_key(url: str | None) -> str:
    """A sort key that keeps a site's pages together: host labels reversed, then the path, without the scheme."""
    host, slash, path = re.sub(r"^[^/?#]*://", "", (url or "").lower()).partition("/")
    return ",".join(reversed(host.split("."))) + ")" + slash + path


def _capture_time(captured_at: str | Column) -> Column:
    """The given time, or that of each page; pages without one get CAPTURED_AT."""
    return F.coalesce(F.lit(captured_at).cast("string"), F.lit(CAPTURED_AT))


def archive_records(pages: DataFrame, captured_at: str | Column = CAPTURED_AT) -> DataFrame:
    """The text of each page's WARC record, and the size of its page in bytes.

    ``pages`` is (page_id, url, html). Of equal payloads of at least
    LEAST_SHARED_BYTES the smallest page_id is the response and the others
    revisit it; so do rows without an id, while rows that repeat the smallest id
    are responses too. Null html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"),
                        _capture_time(captured_at).alias("captured_at"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    shared = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = store(shared.where("n > 1 AND first IS NOT NULL").select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").withColumn("again", F.expr("first IS NOT NULL AND NOT page_id <=> first"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html")))
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"
    return rows.withColumn("block", block).select("size", F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), name, F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Date: "), F.col("captured_at"), F.lit("\r\n"),
        F.when(F.col("again"), F.concat(F.lit(profile), F.col("first").cast("string"), F.lit(">\r\n"))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block")).alias("record"))


def _doublings(size: Column) -> Column:
    """How often the usual size of a page must double to reach this one; at most 31 times."""
    over = F.floor((size - 1) / F.lit(FILE_BYTES // FILE_RECORDS))
    return F.when(over > 0, F.length(F.bin(over))).otherwise(0)


def write_archives(pages: DataFrame, folder: str, captured_at: str | Column = CAPTURED_AT) -> None:
    """Write ``pages`` as gzip-compressed WARC files of bounded length into a new folder.

    Pages go by size: a class holds those up to twice as large as the class before,
    and its archives take half as many records. Few tables have more than one class.
    """
    size = F.octet_length(F.coalesce("html", F.lit("")))
    classes = [row[0] for row in pages.select(_doublings(size)).distinct().collect()]
    for k in sorted(classes) or [0]:
        records = archive_records(pages, captured_at)
        if len(classes) > 1:
            records = records.where(_doublings(F.col("size")) == k)
        (records.select("record").write.mode("append").option("lineSep", "\r\n\r\n").option("compression", "gzip")
         .option("maxRecordsPerFile", max(1, FILE_RECORDS >> k)).text(folder))


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch("-?[0-9]+", number) else None


def read_records(content: bytes, file: str) -> Iterator[tuple]:
    """The captures of one archive, as _CAPTURE lists them; payloads are measured, not taken from the headers."""
    with gzip.open(io.BytesIO(content)) as archive:
        while True:
            offset = archive.tell()
            if not archive.readline():
                return
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(archive.readline, b"\r\n"))
            http, _, payload = archive.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            archive.read(4)
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            if fields["WARC-Type"] == "revisit":
                size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
            url = fields["WARC-Target-URI"]
            yield (url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
                   _page(fields.get("WARC-Refers-To")), size, digest, file, offset)


def _order(capture: tuple) -> tuple:
    """URL key, time and page; captures without an id come first."""
    return capture[0], capture[1], -(1 << 63) if capture[2] is None else capture[2]


def capture_index(spark: SparkSession, folder: str, bounds: list[tuple]) -> DataFrame:
    """All captures of the archives in ``folder``, ordered by URL key, time and page over all partitions.

    ``bounds`` are sorted keys as ``_order`` makes them, at which the runs are cut.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                pieces: dict[int, list[dict]] = {}
                for capture in sorted(read_records(content.as_py(), file.as_py().rpartition("/")[2]), key=_order):
                    pieces.setdefault(bisect_right(bounds, _order(capture)), []).append(dict(zip(_NAMES, capture)))
                yield pa.RecordBatch.from_pylist([{"range": k, "run": v} for k, v in pieces.items()], pa.schema([("range", pa.int32()), ("run", run_type)]))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple]] = []
        last = None

        def out() -> Iterator[pa.RecordBatch]:
            rows = [capture for _, _, capture in merge_runs([[(_order(c), i, c) for c in run] for i, run in enumerate(held)])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), run_type.value_type)], _NAMES)

        for batch in batches:
            for part, run in zip(batch["range"].to_pylist(), batch["run"].to_pylist()):
                if part != last:
                    yield from out()
                    held, last = [], part
                held.append([tuple(capture.values()) for capture in run])
        yield from out()

    run_type = pa.list_(pa.struct([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in _CAPTURE]))
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    cut = store(archives.mapInArrow(runs, f"range int, run array<struct<{_FIELDS}>>"), "capture-runs")
    ranged = cut.repartitionByRange(len(bounds) + 1, "range").sortWithinPartitions("range")
    return ranged.mapInArrow(merged, ", ".join(f"{name} {kind}" for name, kind in _CAPTURE))


def archive_pages(pages: DataFrame, folder: str | None = None, captured_at: str | Column = CAPTURED_AT) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives, read them back and return the index of their captures.

    One row per page, repeated rows included; an empty table gives no rows.
    ``captured_at`` is a time for all pages, or a column of ``pages`` with ISO times in
    UTC, which gives each URL its history. The
    archives stay in ``folder``, a new one in the shared checkpoint folder by
    default. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "archives")
    write_archives(pages, folder, captured_at)
    total = pages.count()
    sample = steady_sample(pages.select(F.col("page_id").cast("long"), "url", _capture_time(captured_at).alias("captured_at")),
                           total, BOUND_PAGES, "page_id", "url").collect()
    keys = sorted(_order((url_key(r.url), r.captured_at, r.page_id)) for r in sample)
    ranges = min(-(-total // RANGE_CAPTURES), len(keys))
    return capture_index(spark, folder, [keys[i * len(keys) // ranges] for i in range(1, ranges)])
