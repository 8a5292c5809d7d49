"""Web archives (WARC 1.1): writing pages with revisits, and reading damaged files.

The reader checks every record.  Where a check fails it searches for the next gzip member or
version line that holds a valid record, goes on from there, and reports the bytes in between
as a gap with the reason.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.common import materialise
from cinelake.plans.common import output_dir
from cinelake.sources.tables import read_table

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
START = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))
LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)\r?$")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "archive string, at bigint, bytes bigint, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary, gap string"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(text: object) -> str:
    return re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", text) if isinstance(text, str) else ""


def warc_record(record_id: str, uri: object, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record; a revisit keeps the response's HTTP headers but not its payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if refers_to else payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(uri),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": PROFILE if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page with a larger id has too: ``page_id``, ``digest``, ``refers_to``."""
    digests = pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    digests = digests.filter(F.col("size") >= least_bytes)
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"), F.count("*").alias("n"), F.count("page_id").alias("named"))
    shared = shared.filter("refers_to != first or named > 0 and named < n").select("digest", "refers_to")
    return digests.join(shared, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = 16_000_000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page as gzip members into files of about ``archive_bytes`` under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty payload.  Of pages
    with equal payloads of at least ``least_bytes`` the one with the largest id is stored as
    response and the others as revisits of it, those without an id included; repeated rows of
    one id are alike.  Spark writes the files, so ``path`` may lie in any store that it reaches.
    """
    repeats = materialise(repeated_payloads(pages, least_bytes)).withColumnRenamed("page_id", "id")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    rows = rows.join(repeats, rows["page_id"].eqNullSafe(repeats["id"]) & (rows["sha1"] == repeats["digest"]), "left").select("page_id", "url", "html", "refers_to")

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members, size = [], 0
        for batch in batches:
            for page, url, html, refers in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                payload = html.encode("utf-8", "surrogatepass")
                name = lambda x: None if pd.isna(x) else f"urn:page:{int(x)}"
                record = warc_record(name(page) or "urn:page:", url, payload, sha1_base32(payload), name(refers), date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                members.append(packer.compress(record) + packer.flush())
                size += len(members[-1])
                if size >= archive_bytes:
                    yield pd.DataFrame({"file": [b"".join(members)]})
                    members, size = [], 0
        if members:
            yield pd.DataFrame({"file": [b"".join(members)]})

    # The text writer ends each row with a separator: an empty gzip member, less its last byte, closes each file.
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    end = packer.flush()
    files = rows.select(F.col("page_id").cast("bigint"), "url", "html", F.col("refers_to").cast("bigint")).mapInPandas(archives, "file binary")
    closed = F.concat("file", F.lit(bytearray(end[:-1]))).cast("string")
    files.select(closed.alias("value")).write.option("maxRecordsPerFile", 1).option("lineSep", end[-1:].decode("latin-1")).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and the place behind it; ValueError says which check failed."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head_end < 0:
        raise ValueError("no record header")
    head = _fields(data[at:head_end])
    if not head.get("content-length", "").isdecimal() or "warc-type" not in head:
        raise ValueError("header without type or length")
    start = head_end + 4
    end = start + int(head["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut off or has a wrong length")
    block = data[start:end]
    digest = head.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise ValueError("block digest differs")
    row = {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head["warc-type"], "target_uri": head.get("warc-target-uri")}
    row["refers_to"] = head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None
    http_end = block.find(b"\r\n\r\n") if head.get("content-type", "").startswith("application/http") else -4
    http, payload = block[: max(0, http_end)], block[http_end + 4 :]
    if head["warc-type"] == "revisit":
        stated = LENGTH.search(http)
        row |= {"payload": None, "payload_bytes": int(stated[1]) if stated else None, "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:")}
    else:
        row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}
    return row, end + 4


def _member(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """What a gzip member holds, the place behind it, and what is wrong with it.

    A damaged or cut member gives what could be unpacked before the fault.
    """
    unpack, out, place, step = zlib.decompressobj(31), [], at, 32_768
    while not unpack.eof:
        piece = data[place : place + step]
        if not len(piece):
            return b"".join(out), place, "gzip member is cut off"
        before = unpack.copy()
        try:
            out.append(unpack.decompress(piece))
        except zlib.error:
            if step == 1:
                return b"".join(out), place, "gzip member is damaged"
            unpack, step = before, 1
            continue
        place += len(piece)
    return b"".join(out), place - len(unpack.unused_data), None


def _inner_records(text: bytes) -> Iterator[dict]:
    """Valid records of an unpacked member, and a row for each gap between them."""
    at, gap, reason = 0, None, ""
    while at < len(text):
        try:
            row, end = parse_record(text, at)
        except ValueError as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            following = text.find(VERSION, at + 1)
            at = following if following >= 0 else len(text)
            continue
        if gap is not None:
            yield {"gap": f"{at - gap} bytes inside a gzip member: {reason}"}
            gap = None
        yield row
        at = end
    if gap is not None:
        yield {"gap": f"{len(text) - gap} bytes inside a gzip member: {reason}"}


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, plain or compressed, and a row for each gap between them.

    ``at`` and ``bytes`` tell where a record, its gzip member or a gap lies in the file.  Records
    from the sound part of a damaged member have 0 bytes, as the gap behind them counts it.
    """
    view, at, gap, reason = memoryview(data), 0, None, ""
    while at < len(data):
        found, problem = [], None
        if data.startswith(GZIP, at):
            text, end, problem = _member(view, at)
            found = list(_inner_records(text))
            if problem is None and not any("record_id" in row for row in found):
                problem = found[0]["gap"] if found else "gzip member is empty"
            if problem:
                yield from ({"at": at, "bytes": 0, **row} for row in found if "record_id" in row)
        else:
            try:
                row, end = parse_record(data, at)
                found.append(row)
            except ValueError as error:
                problem = str(error)
        if problem:
            gap, reason = (at, problem) if gap is None else (gap, reason)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"at": gap, "bytes": at - gap, "gap": reason}
            gap = None
        yield from ({"at": at, "bytes": end - at, **row} for row in found)
        at = end
    if gap is not None:
        yield {"at": gap, "bytes": len(data) - gap, "gap": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``.

    Each row has the file, the place and the length in bytes.  A record's row has its fields
    and, unless ``payloads`` is false, its payload; ``payload_bytes`` and ``payload_digest`` are of
    the full payload also for revisits.  A gap's row has the reason in ``gap`` and no record.
    A file is read by one task, so it must fit into that task's memory.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(bytes(content)):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({"archive": name, **row})
                    size += len(row.get("payload") or b"") + 500
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object).replace({float("nan"): None})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object).replace({float("nan"): None})

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages into archives and read them back: size, digest and kind of each page's record."""
    path = output_dir(spark, "archives", out_dir)
    write_archives(read_table(spark, root, "pages"), path)
    records = read_archives(spark, path, payloads=False).filter("gap is null")
    return records.select(
        F.expr("try_cast(regexp_extract(record_id, '(-?[0-9]+)$', 1) as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '(-?[0-9]+)$', 1) as bigint)").alias("refers_to"),
    )
