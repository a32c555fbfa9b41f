"""Web archives (WARC 1.1): a sharded writer and a reader.

Records are split into ranges of their id and sorted, so the same pages always
give the same files, byte for byte. A file is closed once it has reached a
compressed size. Tasks write under temporary names and rename; a manifest,
written last, lists the files that count. A repeated or speculative task
therefore replaces a file with its equal, and remains of failed ones are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estela.llm.ranges import range_number, range_starts
from estela.session import new_run_folder
from estela.sources.tables import read_table

# Payloads under this many bytes are stored in full even when repeated.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
ARCHIVED_AT = "2026-01-01T00:00:00Z"

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "shard int, file string, records long, bytes long, sha256 string, first_id string, last_id string"


def record_uri(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: object, url: str | None, payload: bytes, refers_to: object | None, archived_at: str) -> bytes:
    """One record, gzipped on its own; a revisit (``refers_to`` given) leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": archived_at,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": _REVISIT}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class ShardFiles:
    """Writes the records of one shard to files of about ``file_bytes`` each."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.done, self.out = shard, file_bytes, [], None

    def add(self, page_id: object, record: bytes) -> None:
        if self.out is None:
            self.file = f"shard-{self.shard:06d}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/_{self.file}.{uuid.uuid4().hex}"
            self.out = self.system.open_output_stream(self.temporary, compression=None)
            self.records, self.size, self.digest, self.first = 0, 0, hashlib.sha256(), page_id
        self.out.write(record)
        self.digest.update(record)
        self.records, self.size, self.last = self.records + 1, self.size + len(record), page_id
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.system.move(self.temporary, f"{self.folder}/{self.file}")
            ends = (str(self.first), str(self.last))
            self.done.append((self.shard, self.file, self.records, self.size, self.digest.hexdigest(), *ends))
            self.out = None


def write_archive(
    pages: DataFrame,
    folder: str,
    shards: int,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    file_bytes: int = FILE_BYTES,
    archived_at: str = ARCHIVED_AT,
) -> DataFrame:
    """Write a record per row below ``folder`` (new, reachable from all executors); return the manifest.

    Of rows with the same payload of at least ``LEAST_SHARED_BYTES`` bytes, the
    smallest id is stored in full and the others refer to it. Null payloads
    count as empty; rows with a null id are stored in full; identical rows give a
    record each; other columns are ignored. No rows give an empty manifest.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("id", "digest").distinct()
    firsts = shared.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # What a repeated payload refers to travels as a row of its own that sorts before the page,
    # so payloads are shuffled once.
    notes = shared.join(firsts, "digest").where("id > refers_to").select("id", "digest", "refers_to")
    together = rows.withColumn("refers_to", F.lit(None).cast(rows.schema["id"].dataType)).unionByName(
        notes.withColumns({"url": F.lit(None).cast("string"), "payload": F.lit(None).cast("binary")})
    )
    starts = range_starts(rows, "id", shards)
    placed = together.withColumn("shard", range_number(F.col("id"), starts))
    ordered = placed.repartition(max(1, len(starts)), "shard").sortWithinPartitions(
        "shard", "id", F.col("payload").isNotNull(), "digest", "url"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, current, refers = None, None, {}
        done = []
        for batch in batches:
            batch = batch.astype({"id": object, "refers_to": object})
            for row in batch.itertuples(index=False):
                page_id = None if pd.isna(row.id) else int(row.id)
                if files is None or files.shard != row.shard:
                    if files is not None:
                        files.close()
                        done += files.done
                    files = ShardFiles(folder, int(row.shard), file_bytes)
                if page_id != current:
                    current, refers = page_id, {}
                if row.payload is None:
                    refers[row.digest] = int(row.refers_to)
                else:
                    target = refers.get(row.digest)
                    files.add(page_id, warc_record(page_id, row.url, bytes(row.payload), target, archived_at))
        if files is not None:
            files.close()
            done += files.done
        yield pd.DataFrame(done, columns=[c.split()[0] for c in _MANIFEST.split(", ")])

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    ordered.mapInPandas(write, _MANIFEST).write.json(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).json(f"{folder}/manifest")


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of an open archive file, one at a time."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while version := plain.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = {}
            while (line := plain.readline().decode("utf-8").strip()) != "":
                name, _, value = line.partition(":")
                headers[name] = value.strip()
            block = plain.read(int(headers["Content-Length"]))
            plain.read(4)
            yield headers, block


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the files in the manifest of ``folder``.

    ``page_id``, ``url``, ``record_type``, ``refers_to`` (of a revisit),
    ``payload_bytes``, ``payload_digest`` and, unless left out, ``payload`` (null
    for a revisit). A payload that does not match its digest raises an error.
    """
    manifest = spark.read.schema(_MANIFEST).json(f"{folder}/manifest")
    files = manifest.select("file").repartition(max(1, manifest.count()), "file")
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def number(uri: str | None) -> int | None:
        return int(uri[10:-1]) if uri and uri != record_uri(None) else None

    def parsed(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        full = headers["WARC-Type"] == "response"
        if full and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
        length = int(http.rpartition(b"Content-Length:")[2])
        kept = payload if full and with_payload else None
        ids = number(headers["WARC-Record-ID"]), number(headers.get("WARC-Refers-To"))
        return ids[0], headers["WARC-Target-URI"], headers["WARC-Type"], ids[1], length, digest, kept

    def frame(records: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(records, columns=names)
        return found.astype({"page_id": "Int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch["file"]:
                records, size = [], 0
                with system.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for headers, block in warc_records(stream):
                        records.append(parsed(headers, block))
                        size += len(block)
                        if size > 8 << 20:
                            yield frame(records)
                            records, size = [], 0
                yield frame(records)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    records = files.mapInPandas(read, f"{schema}, payload binary")
    return records if with_payload else records.drop("payload")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and list the records read back from the files."""
    folder = f"{new_run_folder(spark, 'warc')}/pages"
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_archive(read_table(spark, tables, "pages"), folder, shards)
    records = read_archive(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
