"""Write web pages as WARC archives in page order, sharded and repeatable, and read them back.

Records are sorted by page_id over range partitions. Each task rolls to a new file when the
compressed size reaches a limit, and every record is its own gzip member. Headers and digests
are made anew from the payload alone, so the same pages always give the same bytes. Finished
files are renamed from a name of their attempt and listed in a manifest.

Of pages with the same payload, the one with the largest page_id is stored whole; the others
become revisit records that refer to it. Payloads are compared by their SHA-1 digest. Which
page each revisit refers to travels as a small row of its own, sorted just before the page, so
the payloads are shuffled once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.files import committed, open_file
from martline.plans.sinks import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ROLL_BYTES = 64 << 20
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:x-page:{'' if page is None else page}>"


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def format_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _read_head(stream: io.BufferedIOBase) -> dict[str, str]:
    head = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        head[name.lower()] = value.strip()
    return head


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The WARC header, HTTP header and stored payload of each record."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError("not at the start of a record")
        head = _read_head(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        block.readline()
        http = _read_head(block)
        yield head, http, block.read()
        stream.read(4)


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of each page whose payload a page of a larger id also has."""
    payloads = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    kept = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to")).where("refers_to IS NOT NULL")
    return payloads.join(kept, "digest").where("page_id IS NULL OR page_id < refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
               roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write a record for each row of page_id, url, html; returns the manifest (file, n_records, n_bytes).

    Null html counts as empty. Repeated rows are written as often as they occur, all as the
    same kind of record. Rows without page_id come first and never hold what others refer to,
    unless no page with an id has their payload: then each is a response. An empty table gives
    an empty manifest. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    links = revisits(pages).select("page_id", F.lit(0).alias("is_page"), F.col("digest").alias("url"),
                                   F.lit(None).cast("string").alias("html"), "refers_to")
    rows = links.unionByName(pages.withColumns({"is_page": F.lit(1), "refers_to": F.lit(None).cast("long")}))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, files, size, page, links = TaskContext.get().partitionId(), [], 0, None, {}
        with ExitStack() as stack:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    now = None if row.page_id is None else int(row.page_id)
                    if now != page:
                        page, links = now, {}
                    if not row.is_page:
                        links[row.url] = int(row.refers_to)
                        continue
                    payload = (row.html or "").encode()
                    record = format_record(page, row.url, payload, links.get(hashlib.sha1(payload).hexdigest()), date)
                    if not files or size >= roll_bytes:
                        stack.close()  # commits the file before
                        size = 0
                        files.append([f"pages-{task:06d}-{len(files):05d}.warc.gz", 0, 0])
                        out = stack.enter_context(committed(folder, files[-1][0]))
                    member = gzip.compress(record, 6, mtime=0)
                    out.write(member)
                    size += len(member)
                    files[-1][1:] = files[-1][1] + 1, size
        yield pd.DataFrame(files, columns=["file", "n_records", "n_bytes"])

    ordered = (rows.withColumn("tie", F.xxhash64("html")).repartitionByRange("page_id")
               .sortWithinPartitions("page_id", "is_page", "tie").drop("tie")
               # As text, since a column of numbers with nulls would lose digits of large ids.
               .withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")}))
    return materialize(ordered.mapInPandas(write, "file string, n_records long, n_bytes long"), f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Per record of the files in the manifest: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    A stored payload is checked against its header's digest.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                rows = []
                with open_file(folder, name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, http, payload in read_records(io.BufferedReader(stream, 1 << 20)):
                        digest, kind = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"]
                        if kind == "response" and _digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {head['warc-record-id']} is damaged")
                        rows.append((_page_of(head["warc-record-id"]), head["warc-target-uri"],
                                     int(http["content-length"]), digest, kind, _page_of(head.get("warc-refers-to"))))
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}
                yield pd.DataFrame(columns | {n: pd.array(columns[n], "Int64") for n in ("page_id", "refers_to")})

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInPandas(read, RECORDS)
