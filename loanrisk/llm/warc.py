"""Web archives: pages written as WARC records, read back, and merged into capture histories.

Pages go to archives of bounded size in the shared folder, one record each. Of
records with equal payloads only the first carries the payload; the others are
revisits that refer to it. Reading parses the archives by their records'
lengths, so payloads may hold anything.

Every archive yields a run of captures, sorted by url key, time and page. The
runs are merged into one global order: ranges of the order go to tasks, and
each task merges its share of all runs with a loser tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.session import materialise, new_run_dir

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
BREAK = "\r\n"
#: Records of one archive at most.
ARCHIVE_RECORDS = 2_000
#: Time of capture of pages that don't say theirs.
CAPTURED = "2025-01-01T00:00:00Z"
#: Repeated payloads up to which their digests are sent to every executor; more are joined by shuffling.
BROADCAST_PAYLOADS = 500_000

CAPTURE_FIELDS = ("page_id string, url string, url_key string, captured_at string, record_type string, refers_to string, "
                  "payload_digest string, payload_bytes long, archive string, position long, record_bytes long")


def url_key(url: Column) -> Column:
    """A url's sort key: its host's labels from the last to the first, then the rest, all in lower case."""
    rest = F.regexp_replace(F.lower(url), r"^[^/?#]*://", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    labels = F.array_join(F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\.")), ",")
    return F.concat(labels, F.lit(")"), F.substr(rest, F.length(host) + 1))


def with_first_copies(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """(page_id, url, payload, captured_at, payload_digest, payload_bytes, first_id) of each page.

    ``first_id`` is the smallest id with that payload. Payloads below
    ``LEAST_SHARED_BYTES`` are on their own.
    """
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(None)
    rows = pages.select(F.col(key).alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
                        F.coalesce(time, F.lit(CAPTURED)).alias("captured_at"))
    rows = rows.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    first = materialise(rows.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
                        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                        .filter("copies > 1").drop("copies"), "repeated-payloads")
    small = first.count() <= BROADCAST_PAYLOADS
    return (rows.join(F.broadcast(first) if small else first, "payload_digest", "left")
            .withColumn("first_id", F.coalesce("first_id", "page_id")))


def _record() -> Column:
    """A page's WARC record without the two line breaks that end it."""
    revisit = F.col("first_id") != F.col("page_id")
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    # A header ends at its line break, so line breaks in a url are written as in urls.
    url = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col("url"), "%", "%25"), "\r", "%0D"), "\n", "%0A")
    headers = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
               F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
               F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))),
               F.concat(F.lit("WARC-Target-URI: "), url),
               F.concat(F.lit("WARC-Date: "), F.col("captured_at")),
               F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
               F.concat(F.lit("Payload-Length: "), F.col("payload_bytes").cast("string")),
               F.lit("Content-Type: text/html; charset=utf-8"),
               F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(BREAK, *headers), F.lit(BREAK * 2), body)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id") -> None:
    """Writes each page as a WARC record to archives in ``folder``, which must not exist.

    ``pages`` has ``key``, ``url`` and ``html``, and may have ``captured_at``, the
    time of capture in the ISO form. A null html counts as empty, a null url
    leaves the record without one.
    """
    (with_first_copies(pages, key).select(_record().alias("value"))
     .write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(headers, position, content) of each record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8").split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(headers["Content-Length"])
        if archive[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has another length than it says")
        yield headers, at, archive[end + 4:stop]
        at = stop + 4


def _page(name: str | None) -> str | None:
    return (name and re.fullmatch(r"<urn:page:(.*)>", name, re.DOTALL)[1]) or None


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, with its place; contents are checked and left there.

    A response whose content differs from its digest or length raises.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for headers, at, body in parse_records(content.as_buffer().to_pybytes()):
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["Payload-Length"])
                    if headers["WARC-Type"] == "response" and (hashlib.sha256(body).hexdigest(), len(body)) != (digest, size):
                        raise ValueError(f"{archive}: the record at byte {at} is damaged")
                    url = headers.get("WARC-Target-URI")
                    for mark, c in (("%0D", "\r"), ("%0A", "\n"), ("%25", "%")):
                        url = url and url.replace(mark, c)
                    rows.append({"page_id": _page(headers["WARC-Record-ID"]), "url": url, "captured_at": headers["WARC-Date"],
                                 "record_type": headers["WARC-Type"], "refers_to": _page(headers.get("WARC-Refers-To")),
                                 "payload_digest": digest, "payload_bytes": size, "archive": archive, "position": at,
                                 "record_bytes": len(body)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(n, pa.int64() if n in ("payload_bytes", "position", "record_bytes") else pa.string())
                        for n in ("page_id", "url", "captured_at", "record_type", "refers_to", "payload_digest", "payload_bytes",
                                  "archive", "position", "record_bytes")])
    fields = CAPTURE_FIELDS.replace("url_key string, ", "")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(run, fields)


class LoserTree:
    """Merges sorted runs: each step gives the smallest next item and replays one path of the tree."""

    def __init__(self, runs: list[Iterator]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        count = len(runs)
        self.losers = [0] * max(count, 1)
        winners = [0] * count + list(range(count))
        for node in range(count - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._wins(a, b) else (b, a)
        self.winner = winners[1] if count > 1 else 0

    def _wins(self, a: int, b: int) -> bool:
        """Whether run ``a`` gives its item before run ``b``; ended runs come last, ties go to the earlier run."""
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x, a) < (y, b))

    def __iter__(self) -> Iterator:
        while self.runs and (item := self.heads[self.winner]) is not None:
            yield item
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._wins(self.losers[node], run):
                    self.losers[node], run = run, self.losers[node]
                node //= 2
            self.winner = run


ORDER = ("url_key", "captured_at", "page_id")


def sorted_runs(captures: DataFrame) -> DataFrame:
    """``captures`` with their url keys, stored with each archive's captures in order."""
    names = [f.split()[0] for f in CAPTURE_FIELDS.split(", ")]
    keyed = captures.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit(""))).select(*names)
    return materialise(keyed.sortWithinPartitions("archive", *ORDER), "capture-runs")


def merge_captures(runs: DataFrame) -> DataFrame:
    """Captures in one global order of url key, time and page; reading partition after partition keeps it.

    A busy url is spread over ranges by time and page.
    """
    ranged = runs.repartitionByRange(*ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("archive", "ascending"), *((c, "ascending") for c in ORDER)])
        archives = table.column("archive").to_pylist()
        keys = list(zip(*(table.column(c).to_pylist() for c in ORDER), range(len(archives))))
        bounds = [i for i in range(len(archives)) if not i or archives[i] != archives[i - 1]] + [len(archives)]
        merged = LoserTree([iter(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
        yield from table.take(pa.array([k[-1] for k in merged], pa.int64())).combine_chunks().to_batches()

    return ranged.mapInArrow(run, CAPTURE_FIELDS)


def archive_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Writes ``pages`` to archives, reads them back, and gives their merged capture history.

    One row for each page: (key, payload_bytes, payload_digest, record_type,
    refers_to, url_key, captured_at). Repeated rows with equal keys are written
    each. An empty table gives no rows.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "archives")
    write_archives(pages, folder, key)
    history = merge_captures(sorted_runs(read_captures(spark, folder)))
    kind = pages.schema[key].dataType
    return history.select(F.col("page_id").cast(kind).alias(key), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "captured_at")
