"""WARC archives of web pages: deterministic, sharded, and safe to retry.

Pages are sorted by id into shards of similar size. Each task writes its shards
record by record and starts a new file when one is full, so it never holds more
than a record. Headers and digests are made anew from the payload. A file gets
its final name only when it is complete, and readers open only the files that
the manifest lists; a task that is repeated writes the same bytes again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.common import bind, stored
from dealflow.session import work_dir
from dealflow.sources.tables import read_table

# Compressed bytes after which a file is closed, and uncompressed payload bytes of one shard.
FILE_BYTES = 16 << 20
SHARD_BYTES = 128 << 20
# The ids are dealt into stretches of about as many pages each, and a stretch into cells of equal width; shards consist
# of whole cells. The ends of the stretches come from about so many ids, chosen by hash.
STRETCHES, CELLS, SAMPLE = 128, 512, 20_000

MANIFEST = "file string, records bigint, bytes bigint, sha256 string"
RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record, compressed as a gzip member of its own."""
    lines = [("WARC-Type", kind), *headers, ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """The page as a response, or as a revisit of page ``first`` that keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    headers = [
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if first is None:
        return record("response", headers, http.encode() + payload)
    return record("revisit", [*headers, ("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{first}>")], http.encode())


class RollingWriter:
    """Writes records to ``<shard>-<number>.warc.gz`` and yields a manifest row per finished file."""

    def __init__(self, folder: str, file_bytes: int):
        self.fs, self.folder = _open(folder)
        self.fs.create_dir(self.folder, recursive=True)
        self.file_bytes, self.out, self.shard, self.number = file_bytes, None, None, 0

    def write(self, shard: int, data: bytes) -> Iterator[tuple]:
        if self.out is not None and (shard != self.shard or self.size >= self.file_bytes):
            yield self.close()
        if self.out is None:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.count, self.hash = shard, 0, 0, hashlib.sha256()
            self.name = f"{shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.out.write(data)
        self.hash.update(data)
        self.size += len(data)
        self.count += 1

    def close(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        self.out = None
        return self.name, self.count, self.size, self.hash.hexdigest()


def cell_of(ids: DataFrame) -> Column:
    """The cell of a ``page_id``: never falls as ids grow, and holds few pages wherever the ids lie.

    The same ids give the same cells, however they are partitioned.
    """
    n, low, high = ids.agg(F.count("*"), F.min("page_id"), F.max("page_id")).first()
    share = min(1 << 20, (SAMPLE << 20) // max(n, 1) + 1)
    chosen = ids.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < share).select("page_id").distinct()
    picks = sorted(r.page_id for r in chosen.collect())[:: max(1, min(n, SAMPLE) // STRETCHES)]
    ends = sorted({float(x) for x in (low or 0, *picks, high or 0)})
    page, widths = F.col("page_id").cast("double"), [b - a for a, b in zip(ends, ends[1:])] + [1.0]

    def within(stretch: Column) -> Column:
        start, width = F.array(*map(F.lit, ends))[stretch], F.array(*map(F.lit, widths))[stretch]
        return stretch * CELLS + F.least(F.floor((page - start) / width * CELLS), F.lit(CELLS - 1))

    return bind(F.size(F.filter(F.array(*map(F.lit, ends)), lambda x: x <= page)) - 1, within).cast("int")


def write_archives(
    pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with
    the smallest id is stored and the others refer to it. A NULL html is an empty
    payload. Ids must not be NULL. Where an id is repeated, the first row with a
    payload is stored and the others refer to it.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    facts = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    facts = stored(facts, "warc_facts")
    cell = cell_of(facts)
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    sizes = facts.groupBy(cell.alias("cell")).agg(F.sum(F.col("size") + 500).alias("size"))
    shards = sizes.select("cell", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / SHARD_BYTES).cast("int").alias("shard"))

    firsts = facts.filter(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    links = facts.select("page_id", "digest").distinct().join(firsts, "digest")
    none = F.lit(None).cast("string")
    links = links.select("page_id", F.lit(0).alias("kind"), "digest", "first", none.alias("url"), none.alias("html"))
    rows = pages.select(
        "page_id", F.lit(1).alias("kind"), none.alias("digest"), F.lit(None).cast("bigint").alias("first"), "url", "html"
    )
    # A page's links come just before it, so that no join has to move the payloads.
    # The table of cells has at most STRETCHES * CELLS rows, or a few more.
    placed = links.filter("page_id != first").unionByName(rows).withColumn("cell", cell).join(F.broadcast(shards), "cell")
    n_shards = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    placed = placed.drop("cell").repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "kind", "url")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, files, page, seen = RollingWriter(folder, file_bytes), [], None, {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.page_id != page:
                    page, seen = row.page_id, {}
                if row.kind == 0:
                    seen[row.digest] = int(row.first)
                    continue
                payload = (row.html if isinstance(row.html, str) else "").encode()
                hexed = hashlib.sha1(payload).hexdigest()
                url = row.url if isinstance(row.url, str) else None
                data = page_record(page, url, payload, payload_digest(payload), seen.get(hexed), date)
                if len(payload) >= revisit_bytes:
                    seen.setdefault(hexed, page)
                files += writer.write(row.shard, data)
        if writer.out is not None:
            files.append(writer.close())
        yield pd.DataFrame(files, columns=["file", "records", "bytes", "sha256"])

    manifest = f"{folder}/manifest"
    placed.mapInPandas(write, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files that ``manifest`` lists. Fails if a stored payload does not match its digest."""

    def number(urn: str | None) -> int | None:
        return int(urn[len("<urn:page:") : -1]) if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in parse(io.BufferedReader(stream, 1 << 20)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                        if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} is damaged")
                        first = number(headers.get("WARC-Refers-To"))
                        page = number(headers["WARC-Record-ID"])
                        rows.append((page, headers["WARC-Target-URI"], kind, size, digest, first))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
                yield frame.astype({"refers_to": "Int64"})

    # A list of names is small, but each stands for a task's worth of reading.
    return manifest.select("file").repartition(max(1, manifest.count())).mapInPandas(read, RECORDS)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages and list the records as they read back."""
    folder = work_dir(spark, "warc")
    manifest = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
