"""Write captures as WARC archives, read them back, and merge their index.

Each archive yields a run of its captures sorted by URL key and time. Runs are dealt out
by ranges of that order, and every range merges its share of all runs with a loser tree,
so the whole index comes out in order without a global sort.
"""

from __future__ import annotations

import hashlib
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import written
from tidemark.session import run_folder

INDEX = ("url_key string, captured_at string, page_id bigint, url string, record_type string, payload_digest string, "
         "payload_bytes bigint, refers_to bigint, archive string, position bigint")
MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 5000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzip-packed WARC files.

    Of the records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with
    the largest page id is a response and the others are revisits that refer to it; all
    smaller ones are responses. A null html is an empty payload, a null url an empty one,
    and line breaks in a url are dropped. Repeated rows with that largest id are all
    responses; rows without an id refer to it, and are responses where no copy has one.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.translate(F.coalesce("url", F.lit("")), "\r\n", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1("html"))
    latest = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "latest"))
    joined = rows.join(latest, "digest", "left")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), F.uuid(), F.lit(">\r\nWARC-Date: " + captured_at + "\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.coalesce(F.concat(F.lit("\r\nPage-ID: "), "page_id"), F.lit("")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_PROFILE}\r\nRefers-To-Page-ID: "), "latest")).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"))
    # A record ends in two line breaks; the writer adds the last byte of the second.
    (joined.select(F.concat(header, block, F.lit("\r\n\r"))).write
     .option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder))


def url_key(url: str) -> str:
    """Sort key of a URL: its host from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def records(packed: bytes):
    """Header fields, block and position (before packing) of every record in an archive."""
    reader, buffer, start = zlib.decompressobj(31), bytearray(), 0
    fed = 0

    def fill(size: int) -> bool:
        nonlocal fed
        while len(buffer) < size and fed < len(packed):
            buffer.extend(reader.decompress(packed[fed:fed + _READ_BYTES]))
            fed += _READ_BYTES
        return len(buffer) >= size

    while fill(1):
        size = 4096
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(size := 2 * size):
                raise ValueError("archive ends within a header")
        lines = buffer[:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
        total = end + 4 + int(fields["Content-Length"]) + 4
        if not fill(total):
            raise ValueError("archive ends within a record")
        yield fields, bytes(buffer[end + 4:total - 4]), start
        del buffer[:total]
        start += total


def read_archives(archives: DataFrame) -> DataFrame:
    """Index the records of archives given as rows of ``path`` and ``content``.

    Each archive's captures come as one run, sorted by URL key, time and page id. The
    payload digest of a response is computed anew and must equal the recorded one.
    """
    names = [c.split()[0] for c in INDEX.split(", ")]

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                found = []
                for fields, block, position in records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {path} at {position}")
                    number = lambda name: int(fields[name]) if name in fields else None
                    url = fields["WARC-Target-URI"]
                    found.append((url_key(url), fields["WARC-Date"], number("Page-ID"), url, fields["WARC-Type"], digest,
                                  int(http.rpartition(b"Content-Length: ")[2]), number("Refers-To-Page-ID"), path.rpartition("/")[2], position))
                found.sort(key=order)
                yield pa.RecordBatch.from_pydict({n: [f[i] for f in found] for i, n in enumerate(names)}, schema=_ARROW)

    return archives.select("path", "content").mapInArrow(run, INDEX)


_ARROW = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in INDEX.split(", ")])


def order(entry: tuple) -> tuple:
    """Place of an index entry: URL key, time, page id (null first), archive and position."""
    return entry[0].encode(), entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


class LoserTree:
    """Merge sorted runs with one comparison per level for each entry taken.

    Inner nodes hold the run that lost the match there; the overall winner is on top.
    """

    def __init__(self, runs: list):
        self.runs = [iter(r) for r in runs]
        self.size = len(self.runs)
        self.heads = [self._next(i) for i in range(self.size)]
        self.losers = [-1] * self.size
        for i in range(self.size):
            self._replay(i)

    def _next(self, run: int):
        entry = next(self.runs[run], None)
        return (1,) if entry is None else (0, order(entry), run, entry)

    def _replay(self, winner: int) -> None:
        node = (winner + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = winner
                return
            if self.heads[other] < self.heads[winner]:
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self):
        while self.size and self.heads[top := self.losers[0]][0] == 0:
            yield self.heads[top][3]
            self.heads[top] = self._next(top)
            self._replay(top)


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge index runs into one index in order of URL key, time and page id.

    ``runs`` has the columns of ``INDEX``, in order within each archive. The result's
    partitions follow each other in order, and each holds a range of entries.
    """
    names = [c.split()[0] for c in INDEX.split(", ")]
    keys = ["url_key", "captured_at", "page_id"]

    def merge(batches):
        shares: dict[str, list] = {}
        for batch in batches:
            for entry in zip(*(batch[n].to_pylist() for n in names)):
                shares.setdefault(entry[8], []).append(entry)
        for share in shares.values():
            share.sort(key=order)  # a shuffle may deliver the blocks of one run in any order; on a run in order this is one pass
        merged = list(LoserTree(list(shares.values())))
        for low in range(0, len(merged), 10_000):
            part = merged[low:low + 10_000]
            yield pa.RecordBatch.from_pydict({n: [e[i] for e in part] for i, n in enumerate(names)}, schema=_ARROW)

    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.select(names).repartitionByRange(partitions, *keys).mapInArrow(merge, INDEX)


def archive_captures(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages in a fresh shared folder and return the merged index of what was written."""
    folder = run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, captured_at)
    archives = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return merge_index(written(read_archives(archives), "index-runs"))
