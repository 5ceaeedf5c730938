"""Web archives: pages written as WARC files, and a sequential reader that checks every record.

Each record is a gzip member of its own. The reader decompresses a file bit by bit, finds the end of each record by
its Content-Length and compares the payload with its digest, so it holds one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 18
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, "
          "payload_digest string")
#: Payload bytes that the reader hands on together.
BATCH_BYTES = 8 << 20


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return head, payload


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000) -> int:
    """Writes a record for each row of `pages` (page_id, url, html) and returns the number of records.

    Of equal payloads of at least `min_revisit_bytes`, that with the largest id becomes the response, and the others
    refer to it without repeating the payload. A NULL html is an empty payload. Rows that repeat the largest id are
    all responses, as are rows without any id to refer to. `folder` must be reachable from every executor. A task that
    runs again replaces its own file.
    """
    pages = pages.select(
        F.col("page_id").cast("string").alias("page"), "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    originals = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    linked = pages.join(originals, "digest", "left").select(
        "page", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        name = f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        attempt, n = f"{name}.{uuid.uuid4().hex}", 0
        with files.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    out.write(_member(page_record(page.page, page.url, page.payload, page.digest, page.refers_to, date)))
                    n += 1
        files.move(attempt, name)
        yield pd.DataFrame({"n": [n]})

    return linked.mapInPandas(write, "n long").agg(F.sum("n")).first()[0] or 0


def page_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response, or a revisit of the page `refers_to`, with the headers of the HTTP answer."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    block = head if refers_to else head + payload
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the `.warc.gz` files in a folder; a broken record or a wrong digest ends the job with an error.

    For a revisit, `payload` is NULL, and size and digest are those of the page that it refers to.
    """
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                files, name = open_folder(path)
                rows, held = [], 0
                with files.open_input_stream(name, compression=None) as stream:
                    for record in records(iter(lambda: stream.read(CHUNK), b"")):
                        rows.append(_row(record))
                        held += len(record.block)
                        if held > BATCH_BYTES:
                            yield _frame(rows)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows)

    return paths.mapInPandas(read, RECORD)  # Spark deals files out by their size


def records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """The records of one archive, given as the compressed bytes of its gzip members in pieces of any size."""
    member, plain = zlib.decompressobj(31), bytearray()
    for chunk in chunks:
        while chunk:
            plain += member.decompress(chunk)
            chunk = member.unused_data
            if member.eof:
                yield _parse(plain)
                member, plain = zlib.decompressobj(31), bytearray()
            elif chunk:
                raise ValueError("unread bytes inside a gzip member")
    if plain:
        raise ValueError("the archive ends inside a record")


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    local = re.fullmatch(r"(?:file:)?/+(.*)", path)
    return (pyarrow.fs.LocalFileSystem(), "/" + local[1]) if local else pyarrow.fs.FileSystem.from_uri(path)


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(level=6, wbits=31)
    return packer.compress(record) + packer.flush()


def _parse(plain: bytearray) -> Record:
    end = plain.find(b"\r\n\r\n")
    version, *lines = plain[:end].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    start, length = end + 4, int(headers["Content-Length"])
    if end < 0 or not version.startswith("WARC/") or plain[start + length:] != b"\r\n\r\n":
        raise ValueError(f"a record's content does not have the stated length: {headers.get('WARC-Record-ID')}")
    record = Record(headers, bytes(plain[start:start + length]))
    if headers["WARC-Type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(record.http_parts()[1]).digest()).decode()
        if digest != headers["WARC-Payload-Digest"]:
            raise ValueError(f"a payload does not match its digest: {headers['WARC-Record-ID']}")
    return record


def _row(record: Record) -> tuple:
    head, payload = record.http_parts()
    own = record.headers["WARC-Type"] == "response"
    size = len(payload) if own else int(re.search(rb"Content-Length: (\d+)", head)[1])
    digest = base64.b32decode(record.headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return (record.headers["WARC-Record-ID"], record.headers["WARC-Type"], record.headers["WARC-Target-URI"],
            record.headers.get("WARC-Refers-To"), payload if own else None, size, digest)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
