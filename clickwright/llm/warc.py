"""WARC archives: one gzip member per record, written and read by Spark tasks.

``write_archives`` lets Spark's text sink place and commit the files, so a lost
executor or a repeated task never leaves half a record or a second copy.
``read_archives`` opens each archive in one task and reads it from start to end
in bounded pieces: zlib inflates member by member, ``Content-Length`` frames
the payload, and its SHA-1 is compared with ``WARC-Payload-Digest``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 1 << 20
BREAK = b"\r\n\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record.  With ``refers_to`` it is a revisit, which keeps
    the HTTP header with the payload's length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + BREAK
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and UNSAFE.sub(lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)])
    return gzip.compress(head.encode() + BREAK + block + BREAK, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write one record per row of ``pages`` (record_id, url, payload, refers_to)
    to gzip archives below ``path``, which must not exist.

    ``record_id`` is a URI; a null payload counts as empty; without a url the
    record has no target field, and white space or angle brackets in one are
    percent-encoded.
    """

    @F.pandas_udf("binary")
    def members(record_id: pd.Series, url: pd.Series, payload: pd.Series, refers_to: pd.Series) -> pd.Series:
        made = (warc_record(i, u, bytes(p or b""), r, date) for i, u, p, r in zip(record_id, url, payload, refers_to))
        return pd.Series([unended(m) for m in made], dtype=object)

    # The text sink writes each row's bytes as they are and ends them with the separator.
    rows = pages.select(members("record_id", "url", "payload", "refers_to").cast("string").alias("value"))
    rows.write.option("lineSep", "\0").text(path)


def unended(member: bytes) -> bytes:
    """A gzip member without the zero byte that ends it.  The last byte is zero
    for all records under 16 MB; a larger one gets an empty member after it."""
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def inflated_members(stream) -> Iterator[Iterator[bytes]]:
    """For each gzip member of ``stream`` an iterator of its inflated pieces,
    to be used up before the next member is asked for."""
    raw = stream.read(PIECE)

    def pieces() -> Iterator[bytes]:
        nonlocal raw
        inflater = zlib.decompressobj(wbits=31)
        while not inflater.eof:
            piece = inflater.decompress(raw, PIECE)
            raw = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            if piece:
                yield piece
            if not raw and (inflater.eof or len(piece) < PIECE):
                raw = stream.read(PIECE)
                if not raw and not inflater.eof:
                    raise EOFError("the archive ends within a record")

    while raw:
        yield pieces()


def read_head(pieces: Iterator[bytes], held: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) up to the empty line, and the bytes after it."""
    while BREAK not in held:
        held += next(pieces)
    head, _, rest = held.partition(BREAK)
    lines = head.decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def read_record(pieces: Iterator[bytes], keep_payload: bool = False) -> dict | None:
    """One record's fields; None for an empty member."""
    first = next(pieces, None)
    if first is None:
        return None
    warc, rest = read_head(pieces, first)
    left = int(warc["content-length"])
    while BREAK not in rest:
        rest += next(pieces)
    left -= rest.index(BREAK) + len(BREAK)
    http, rest = read_head(pieces, rest)
    sha1, kept, length = hashlib.sha1(), [], left
    while True:
        piece, rest = rest[:left], rest[left:]
        left -= len(piece)
        sha1.update(piece)
        if keep_payload:
            kept.append(piece)
        if not left:
            break
        rest = next(pieces)
    if rest + b"".join(pieces) != BREAK:
        raise ValueError(f"record {warc['warc-record-id']} is longer than its Content-Length")
    revisit = warc["warc-type"] == "revisit"
    stated = warc["warc-payload-digest"].removeprefix("sha1:")
    return {
        "record_id": warc["warc-record-id"].strip("<>"),
        "record_type": warc["warc-type"],
        "url": warc.get("warc-target-uri"),
        "refers_to": warc["warc-refers-to"].strip("<>") if revisit else None,
        "payload_bytes": int(http["content-length"]) if revisit else length,
        "payload_digest": stated,
        "verified": None if revisit else base64.b32encode(sha1.digest()).decode() == stated,
        "payload": b"".join(kept) if keep_payload and not revisit else None,
    }


RECORD = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
          "payload_digest string, verified boolean, payload binary")


def read_archives(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """One row per record of the archives below ``path``.

    ``verified`` says whether the payload's digest is the stated one (null for
    revisits, which hold no payload).  Payloads are returned only on request;
    without them a record of any length takes a few megabytes of memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (x for batch in batches for x in batch["path"]):
            store, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", name))
            with store.open_input_stream(inner, compression=None) as stream:
                rows, held = [], 0
                for pieces in inflated_members(stream):
                    if row := read_record(pieces, keep_payload):
                        rows.append(row)
                        held += len(row["payload"] or b"")
                    if len(rows) >= 1000 or held > 16 * PIECE:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    tasks = max(1, files.count())
    return files.repartition(tasks, "path").mapInPandas(read, RECORD)


def archived_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (record_id, order, url, payload) with ``refers_to``: the record
    that holds the same payload first, by ``order``; null for that one itself.

    Payloads under ``least_bytes`` are all stored.  Where equal payloads share
    the smallest ``order``, the first record id decides, and rows equal in that
    as well are all stored.
    """
    keyed = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("sha1", F.sha1("payload"))
    first = (keyed.where(F.length("payload") >= least_bytes).groupBy("sha1")
             .agg(F.min(F.struct("order", "record_id"))["record_id"].alias("first")))
    other = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return keyed.join(first, "sha1", "left").withColumn("refers_to", other).drop("sha1", "first")
