"""Write web pages to WARC archives and read archives back.

Pages with equal payloads are stored once and referred to by the others. Long records
are written as segments: a first record and continuations that name it. Reading groups
the segments of a record by the record they continue, puts them in order, verifies the
total length and takes the payload out of its chunked transfer framing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbox.llm.clusters import join_hot
from meterbox.session import checkpointed, run_folder, table_path

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8192
MIN_SHARED_BYTES = 100
FETCHED_AT = "1970-01-01T00:00:00Z"
VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: What stands between two records. No block holds it: segments end inside such bytes.
BOUNDARY = RECORD_END.encode() + VERSION
RECORD = ("page_id string, url string, record_type string, refers_to string, digest string, "
          "origin string, segment int, total long, complete boolean, block binary")
PAGE = ("page_id string, url string, record_type string, refers_to string, digest string, "
        "complete boolean, payload_bytes long, payload binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in chunked transfer framing."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None where the framing is broken."""
    parts, at = [], 0
    while match := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size, start = int(match[1], 16), match.end()
        if not size:
            return b"".join(parts)
        if body[start + size:start + size + 2] != b"\r\n":
            return None
        parts.append(body[start:start + size])
        at = start + size + 2
    return None


def segments(block: bytes, size: int) -> list[bytes]:
    """Cut a block into parts of at most `size` bytes, none of which holds a record boundary."""
    parts, start = [], 0
    while start < len(block) or not parts:
        part = block[start:start + size]
        inside = (b"\r\n\r\n" + part + b"\r\n\r\n").find(BOUNDARY)
        if inside >= 0:
            part = part[:inside + 2]
        parts.append(part)
        start += len(part)
    return parts


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record up to its end mark, without fields that are None."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return VERSION + "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None,
                 size: int) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit."""
    common = {"WARC-Date": FETCHED_AT, "WARC-Target-URI": re.sub(r"\s", "%20", url),
              "WARC-Payload-Digest": f"sha256:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
                      "WARC-Refers-To": f"<urn:page:{refers_to}>", **common},
                     head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = segments(block, size)
    for number, part in enumerate(parts, 1):
        first, last = number == 1, number == len(parts)
        yield record({
            "WARC-Type": "response" if first else "continuation",
            "WARC-Record-ID": f"<urn:page:{page_id}>" if first else f"<urn:page:{page_id}:{number}>",
            "WARC-Segment-Number": number if len(parts) > 1 else None,
            "WARC-Segment-Origin-ID": None if first else f"<urn:page:{page_id}>",
            "WARC-Segment-Total-Length": len(block) if last and not first else None, **common}, part)


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to compressed archives.

    Of pages with equal payloads of at least `MIN_SHARED_BYTES` bytes the one with the
    smallest id is a response and the others are revisits of it; repeated rows of that
    page are responses too. A null `html` is an empty payload. Rows without an id are
    always responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = checkpointed(
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    marked = join_hot(rows, shared, "digest", "page_id", "left").withColumn(
        "refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")).cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[["page_id", "url", "payload", "digest", "refers_to"]].itertuples(index=False)
            yield pd.DataFrame({"record": [
                r for *page, refers_to in rows
                for r in page_records(*page, refers_to if isinstance(refers_to, str) else None, segment_bytes)]})

    (marked.withColumn("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")))
     .mapInPandas(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


HEADER = re.compile(rb"([A-Za-z-]+): ?([^\r\n]*)\r\n")


def parse_record(data: bytes) -> tuple:
    """The fields of `RECORD` from a record without its version line."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {m[1].decode().lower(): m[2].decode("utf-8", "replace") for m in HEADER.finditer(head + b"\r\n")}
    length = int(fields.get("content-length", -1))
    page = lambda name: re.sub(r"^<urn:page:|>$", "", fields[name]) if name in fields else None
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    kind = fields.get("warc-type")
    own, origin = page("warc-record-id"), page("warc-segment-origin-id")
    first = own if origin is None else origin
    return (first, fields.get("warc-target-uri"), kind, page("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:"), first,
            int(number) if number else None, int(total) if total else None,
            0 <= length <= len(block), block[:max(length, 0)])


def parse_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RECORD.split(", ")]
    for batch in batches:
        data = (bytes(value).removeprefix(VERSION) for value in batch["value"])
        rows = pd.DataFrame([parse_record(d) for d in data], columns=columns)
        yield rows.astype({"segment": "Int32", "total": "Int64"})


def payload_of(record_type: str, block: bytes) -> tuple[int | None, bytes | None]:
    """Length and content of a payload, without the HTTP header and transfer framing.

    A revisit has no content and keeps the length in its header.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    head = head.lower()
    if record_type == "revisit":
        length = re.search(rb"content-length: *([0-9]+)", head)
        return (int(length[1]) if length else None), None
    payload = unchunked(body) if b"transfer-encoding: chunked" in head else body
    return (None if payload is None else len(payload)), payload


def take_payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [payload_of(kind, bytes(block)) for kind, block in zip(batch["record_type"], batch["block"])]
        kept = batch[["page_id", "url", "record_type", "refers_to", "digest"]]
        yield kept.assign(complete=[bool(c) and n is not None for c, (n, _) in zip(batch["complete"], found)],
                          payload_bytes=pd.array([n for n, _ in found], dtype="Int64"),
                          payload=[payload for _, payload in found])


def join_segments(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for each copy of a segmented record, `complete` if no byte is missing."""
    parts = parts.sort_values("segment")
    firsts = parts[parts["segment"] == 1]
    once = parts.drop_duplicates("segment")
    block = b"".join(map(bytes, once["block"]))
    whole = bool(once["complete"].all() and once["total"].max() == len(block))
    return (firsts if len(firsts) else parts.head(1)).assign(block=[block] * max(1, len(firsts)), complete=whole)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives in a folder, with their payloads.

    Revisits have the digest of the payload they refer to and no payload of their own.
    `complete` is false where segments or bytes are missing or the framing is broken.
    """
    data = (spark.read.option("lineSep", BOUNDARY.decode()).text(path)
            .where(F.length("value") > 0))
    segmented = F.substring_index("value", "\r\n\r\n", 1).contains("\nWARC-Segment-Number:")
    value = F.col("value").cast("binary").alias("value")
    single = data.where(~segmented).select(value).mapInPandas(parse_records, RECORD)
    parts = data.where(segmented).select(value).mapInPandas(parse_records, RECORD)
    joined = parts.groupBy("origin", "digest").applyInPandas(join_segments, RECORD)
    columns = ["page_id", "url", "record_type", "refers_to", "digest", "complete", "block"]
    return single.union(joined).select(*columns).mapInPandas(take_payloads, PAGE)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's payload."""
    folder = run_folder(spark, "archive")
    write_archive(spark.read.parquet(table_path(data_dir, "pages")), folder)
    digest = F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256))
    return read_archive(spark, folder).select(
        F.expr("try_cast(page_id as long)").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))
