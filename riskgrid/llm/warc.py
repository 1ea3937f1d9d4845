"""Web archives: pages written as WARC records and read back.

Long captures are cut into a first record and continuation records. Reading
groups those by the record they continue, orders them by segment number, checks
the total length and undoes the chunked transfer framing of the HTTP response.
Pages with equal payloads are stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.tables import read, stored
from riskgrid.session import fresh_path

VERSION = b"WARC/1.1"
SEGMENT = 1 << 15       # bytes of a capture in one record
CHUNK = 1 << 13         # bytes in one chunk of an HTTP response
DATE = "2026-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked framing; a chunk ends inside every text that looks like a record's start."""
    cuts, at = set(range(0, len(payload), CHUNK)), payload.find(VERSION)
    while at >= 0:
        cuts.add(at + 4)
        at = payload.find(VERSION, at + 1)
    ends = [*sorted(cuts), len(payload)]
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(ends, ends[1:]) if b > a]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of chunked framing, or None if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None]
    return VERSION + b"\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(page_id, url, payload: bytes, digest: str, revisit: bool, unique: str,
                 segment: int = SEGMENT) -> list[bytes]:
    """The WARC records of one page; ``digest`` is its SHA-1 in hex, ``unique`` names the capture."""
    digest = base64.b32encode(bytes.fromhex(digest)).decode()
    name = lambda k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{unique}/{k}')}>"
    fields = {"WARC-Date": DATE, "WARC-Target-URI": None if url is None else "".join(str(url).split()),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Page-ID": page_id}
    if revisit:
        return [record({"WARC-Type": "revisit", "WARC-Record-ID": name(1), **fields, "WARC-Profile": REVISIT}, b"")]
    block = HTTP + chunked(payload)
    fields = {"WARC-Type": "response", "WARC-Record-ID": name(1), **fields,
              "Content-Type": "application/http; msgtype=response"}
    if len(block) <= segment:
        return [record(fields, block)]
    out = [record({**fields, "WARC-Segment-Number": 1}, block[:segment])]
    for k, at in enumerate(range(segment, len(block), segment), 2):
        out.append(record({"WARC-Type": "continuation", "WARC-Record-ID": name(k), "WARC-Date": DATE,
                           "WARC-Segment-Origin-ID": name(1), "WARC-Segment-Number": k,
                           "WARC-Segment-Total-Length": len(block) if at + segment >= len(block) else None},
                          block[at:at + segment]))
    return out


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, segment: int = SEGMENT) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    The payload is the html in UTF-8; null is empty. Of pages with equal
    payloads of at least ``min_bytes`` bytes the one with the largest page_id
    is stored and the others revisit it. Repeated rows with that page_id are
    all stored; rows without a page_id only if no other row has the payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    latest = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("latest")))
    revisit = F.col("latest").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("latest")))

    def write(batches):
        task, row = TaskContext.get().partitionId(), 0
        folder = path.rsplit("/", 1)[-1]
        for batch in batches:
            records = []
            for page_id, url, payload, digest, again in batch.itertuples(index=False):
                row += 1
                records += page_records(page_id, url, payload, digest, again, f"{folder}/{task}/{row}", segment)
            yield pd.DataFrame({"record": records})

    kept = rows.join(latest, "sha1", "left").select(F.col("page_id").cast("string").alias("page_id"), "url", "payload", "sha1",
                                                    F.coalesce(revisit, F.lit(False)).alias("revisit"))
    # The text writer copies the bytes of a value and ends each record with an empty line.
    (kept.mapInPandas(write, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Single records of the archives in ``path`` with the header fields needed to put captures together."""
    texts = spark.read.option("lineSep", "\r\n\r\n" + VERSION.decode() + "\r\n").text(path)
    columns = ["origin", "segment", "total", "type", "page_id", "digest", "block"]

    def parse(batches):
        for batch in batches:
            rows = []
            for raw in batch["value"]:
                head, _, block = raw.partition(b"\r\n\r\n")
                fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n") if ": " in x)
                size = int(fields.get("Content-Length", 0))
                total = fields.get("WARC-Segment-Total-Length")
                number = int(fields.get("WARC-Segment-Number", 0))
                rows.append((fields.get("WARC-Segment-Origin-ID", fields.get("WARC-Record-ID")), number,
                             int(total) if total else size if not number else None, fields.get("WARC-Type"),
                             fields.get("WARC-Page-ID"), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                             block[:size]))
            out = pd.DataFrame(rows, columns=columns)
            yield out.assign(total=out["total"].astype("Int64"))

    return texts.select(F.col("value").cast("binary").alias("value")).mapInPandas(
        parse, "origin string, segment int, total long, type string, page_id string, digest string, block binary")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Captures of the archives in ``path``: page_id (string), type, digest, payload, complete.

    ``complete`` is false, and ``payload`` null, if segments are missing, the
    total length differs, the framing is broken or the digest doesn't match.
    Revisit records are complete and have no payload.
    """
    records = read_records(spark, path)
    whole = F.col("segment") == 0
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (records.where(~whole).groupBy("origin")
              .agg(F.max("total").alias("total"), F.min_by("type", "segment").alias("type"),
                   F.max("page_id").alias("page_id"), F.max("digest").alias("digest"), parts.alias("parts"))
              .select("total", "type", "page_id", "digest", F.col("parts.block").alias("blocks")))
    single = records.where(whole).select("total", "type", "page_id", "digest", F.array("block").alias("blocks"))

    def decode(batches):
        for batch in batches:
            payloads = []
            for kind, total, digest, blocks in zip(batch["type"], batch["total"], batch["digest"], batch["blocks"]):
                block, payload = b"".join(blocks), None
                if kind == "response" and len(block) == total:
                    payload = unchunked(block.partition(b"\r\n\r\n")[2])
                payloads.append(payload if payload is not None and sha1(payload) == digest else None)
            complete = np.array([p is not None for p in payloads], bool) | (batch["type"] == "revisit")
            yield batch[["page_id", "type", "digest"]].assign(payload=payloads, complete=complete)

    return single.unionByName(joined).mapInPandas(
        decode, "page_id string, type string, digest string, payload binary, complete boolean")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe what reading the archives gives back.

    Per page: page_id, payload_bytes, payload_digest, record_type, refers_to.
    A revisit record has no payload of its own; its size and the page that
    holds it come from the stored capture with the same digest.
    """
    path = fresh_path(spark, "page_archive")
    write_archives(read(spark, folder, "pages"), path)
    captures = stored(read_captures(spark, path).where("complete").select(
        F.col("page_id").cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), F.col("type").alias("record_type")), "captures")
    held = (captures.where("record_type = 'response'").groupBy("payload_digest")
            .agg(F.max("page_id").alias("holder"), F.max("payload_bytes").alias("held_bytes")))
    return captures.join(held, "payload_digest", "left").select(
        "page_id", F.coalesce("payload_bytes", "held_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"))
