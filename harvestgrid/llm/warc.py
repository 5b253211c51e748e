"""WARC archives of web pages and a merged index of their captures.

Pages are written as WARC records through Spark's own writer, so the archives
can lie in any store that Spark reaches. Equal payloads are stored once: the
other captures become revisit records. Reading the archives back gives each
file's captures as a run, sorted where the file is read. The runs are dealt into
ranges of URL key and time, and a loser tree merges those that meet in a range
into capture histories in one global order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.llm.stages import run_folder, stage
from harvestgrid.session import ship_package

#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT_BYTES = 1000
#: Records in an archive file; a file is read as a whole.
FILE_RECORDS = 2000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = ("url_key string, timestamp string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, run string, offset long")


def url_key(url: str) -> str:
    """Host labels in reverse order, then the path, so that a site's captures
    lie together: ``com,example,www)/a?b=1``. Case, scheme, port and fragment
    don't count. A missing URL has the empty key."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?([^/:?#]*)(?::\d+)?([^#]*)", url.lower())
    if not found:
        return url.lower()
    return ",".join(reversed(found[1].split("."))) + ")" + (found[2] or "/")


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def with_originals(pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` with the payload's size and digest, and ``refers_to``: of equal
    payloads that are large enough, the greatest id is the original."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = stage(pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"),
                                 F.sha1(payload).alias("payload_digest")), f"{folder}/digests")
    originals = stage(digests.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest", "payload_bytes")
                      .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                      f"{folder}/originals")
    revisits = digests.join(originals, ["payload_digest", "payload_bytes"]).where("page_id < original").select(
        "page_id", F.col("original").alias("refers_to")).distinct()
    return (pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha1(payload)})
            .join(revisits, "page_id", "left"))


def write_archives(pages: DataFrame, path: str, captured: str = "2020-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html and
    optionally ``captured``, an ISO time) as gzipped WARC files in ``path``."""
    rows = with_originals(pages, path + "-work")
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    time = F.col("captured") if "captured" in pages.columns else F.lit(captured)
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col("page_id"))), line("WARC-Date", time),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 line("WARC-Refers-To", record_id(F.col("refers_to"))))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(F.concat(http, body)).cast("string")), F.lit("\r\n"))
    (rows.select(F.concat(header, http, body).alias("value")).write
     .option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def records_of(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, payload) of the records of an uncompressed archive."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:head_end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(": "), "") for line in lines)
        start = head_end + 4
        end = start + int(headers["Content-Length"])
        http_end = data.index(b"\r\n\r\n", start, end)
        headers["HTTP-Length"] = re.search(rb"(?i)content-length: (\d+)", data[start:http_end])[1].decode()
        yield at, headers, data[http_end + 4:end]
        at = end + len(RECORD_END)


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives of ``path``, each file's a sorted run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        number = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">"))
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = []
                for offset, h, payload in records_of(zlib.decompress(content.as_py(), 47)):
                    digest = h["WARC-Payload-Digest"].removeprefix("sha1:")
                    if h["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {name} at byte {offset}")
                    entries.append({
                        "url_key": url_key(h["WARC-Target-URI"]), "timestamp": re.sub(r"\D", "", h["WARC-Date"]),
                        "page_id": number(h["WARC-Record-ID"]), "payload_bytes": int(h["HTTP-Length"]), "payload_digest": digest,
                        "record_type": h["WARC-Type"], "refers_to": number(h["WARC-Refers-To"]) if "WARC-Refers-To" in h else None,
                        "run": name.rsplit("/", 1)[1], "offset": offset})
                entries.sort(key=capture_order)
                yield pa.RecordBatch.from_pylist(entries, schema=ENTRY_SCHEMA)

    # one file at a time: a batch of files would hold all their contents at once
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, ENTRY)


ENTRY_SCHEMA = pa.schema([
    ("url_key", pa.string()), ("timestamp", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("run", pa.string()), ("offset", pa.int64())])


def capture_order(entry: dict) -> tuple:
    return entry["url_key"], entry["timestamp"], entry["page_id"], entry["run"], entry["offset"]


def merge_runs(runs: list[list[dict]], key: Callable[[dict], tuple] = capture_order) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: every inner node holds the run that
    lost there, so the next entry takes one comparison for each level."""
    k = len(runs)
    if not k:
        return
    heads = [iter(run) for run in runs]
    current = [next(head, None) for head in heads]
    ranks = [(entry is None, key(entry) if entry is not None else ()) for entry in current]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if ranks[a] <= ranks[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while current[best] is not None:
        yield current[best]
        current[best] = entry = next(heads[best], None)
        ranks[best] = (entry is None, key(entry) if entry is not None else ())
        node = (best + k) // 2
        while node:
            if ranks[losers[node]] < ranks[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str, ranges: int) -> DataFrame:
    """All captures in the archives of ``path`` by URL key, time and id: sorted
    within each partition, and the partitions follow one another.

    The page id is part of the order, so a URL with very many captures is
    spread over several ranges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for entry in batch.to_pylist():
                runs.setdefault(entry["run"], []).append(entry)
        merged = list(merge_runs([sorted(r, key=capture_order) for r in runs.values()]))
        for i in range(0, len(merged), 10_000):
            yield pa.RecordBatch.from_pylist(merged[i:i + 10_000], schema=ENTRY_SCHEMA)

    return capture_runs(spark, path).repartitionByRange(ranges, "url_key", "timestamp", "page_id").mapInArrow(run, ENTRY)


def archive_round_trip(pages: DataFrame, ranges: int) -> DataFrame:
    """Archive ``pages`` in the session's shared folder and return the index of
    what the archives hold. Null HTML is an empty payload, a null URL an empty
    one; rows with a repeated id are archived each time they appear."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "warc")
    write_archives(pages, f"{folder}/archives")
    return capture_index(spark, f"{folder}/archives", ranges)
