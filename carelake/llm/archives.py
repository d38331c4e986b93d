"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC archive opens with a version record whose text names the fields of all later header
lines: five in version 1 (URL, IP address, date, media type, length), ten in version 2 (with
result code, checksum, location, offset and file name before the length). The declared length
tells where a record ends. Each record gets the WARC header that a crawler would have written:
type, identifier, date, address and digests. Of records with equal payloads the earliest
capture stays whole, and later ones become revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by the version that an archive declares.
FIELDS = {
    b"1": ["url", "ip", "date", "media", "length"],
    b"2": ["url", "ip", "date", "media", "result", "checksum", "location", "offset", "name", "length"],
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one written archive.
RECORDS_PER_ARCHIVE = 5000


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """An archive's bytes, from any number of gzip members or as they are."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC archive after its version record: header fields and ``block``.

    A header line that does not fit the declared version, or a length beyond the archive's end,
    raises ValueError with its place.
    """
    content, at, fields = unpacked(content), 0, None
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        values = content[at : stop if stop >= 0 else len(content)].rstrip(b"\r").split(b" ")
        names = fields or FIELDS[b"2" if len(values) == len(FIELDS[b"2"]) else b"1"]
        if stop < 0 or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no header line of this ARC version at byte {at}")
        record = dict(zip(names, values, strict=True))
        block = content[stop + 1 : stop + 1 + int(record["length"])]
        if len(block) != int(record["length"]):
            raise ValueError(f"the record at byte {at} is cut off")
        if record["url"].startswith(b"filedesc:"):
            version = block.split(b" ", 1)[0]
            if version not in FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = FIELDS[version]
        else:
            yield record | {"at": at, "block": block}
        at = stop + 1 + len(block)


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head with its closing empty line, and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


CAPTURES = "uri string, captured string, ip string, media string, record_id string, head binary, payload binary, payload_bytes long, digest string"


def captures(archives: DataFrame) -> DataFrame:
    """One row per record of ARC archives given as (path, content), with its payload and digest."""

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
                rows = []
                for r in arc_records(content or b""):
                    head, payload = http_parts(r["block"])
                    uri, date = r["url"].decode("utf-8", "replace"), r["date"].decode("ascii", "replace")
                    ident = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {r['at']} {date} {uri}").urn
                    rows.append(
                        (uri, date.ljust(14, "0"), r["ip"].decode("ascii", "replace"), r["media"].decode("ascii", "replace"))
                        + (ident, head, payload, len(payload), sha1(payload))
                    )
                for low in range(0, len(rows), 500):
                    columns = zip(*rows[low : low + 500], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f"c{i}" for i in range(len(types))]
                    )

    types = [pa.string()] * 5 + [pa.binary()] * 2 + [pa.int64(), pa.string()]
    return archives.select("path", "content").mapInArrow(read, CAPTURES)


def warc_rows(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Each capture as the bytes of a WARC record, without the two line ends that close it.

    Captures of equal payloads of at least ``least_bytes`` are revisits of the earliest one.
    """
    order = F.struct("captured", "uri", "record_id")
    large = F.col("payload_bytes") >= least_bytes
    first = records.where(large).groupBy("digest", "payload_bytes").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    known = records.join(first.where("n > 1").drop("n"), ["digest", "payload_bytes"], "left")
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    d = lambda c, a, n: F.substring(c, a, n)
    iso = lambda c: F.concat(
        d(c, 1, 4), F.lit("-"), d(c, 5, 2), F.lit("-"), d(c, 7, 2), F.lit("T"),
        d(c, 9, 2), F.lit(":"), d(c, 11, 2), F.lit(":"), d(c, 13, 2), F.lit("Z"),
    )
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", iso(F.col("captured"))),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit(IDENTICAL)),
                line("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">"))),
                line("WARC-Refers-To-Target-URI", F.col("first.uri")),
                line("WARC-Refers-To-Date", iso(F.col("first.captured"))),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("media"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return known.select(F.concat(head.cast("binary"), block).alias("value"))


def write_warc(records: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write captures as gzipped WARC archives of bounded length."""
    rows = warc_rows(records, least_bytes).select(F.col("value").cast("string"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_ARCHIVE}
    rows.write.options(**options).text(folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record of a WARC archive."""
    content, at = unpacked(content), 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at : max(end, at)].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, content[start:at]
        at += 4


READ = "uri string, record_type string, payload_bytes long, payload_digest string, refers_to_uri string"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a folder of WARC archives.

    Length and digest of a payload are taken from the bytes read, and those of a revisit from
    its header, as it has no payload of its own.
    """

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    payload, kind = http_parts(block)[1], fields["warc-type"]
                    size, digest = len(payload), sha1(payload)
                    if kind == "revisit":
                        size, digest = int(fields["x-payload-length"]), fields["warc-payload-digest"].partition(":")[2]
                    rows.append((fields["warc-target-uri"], kind, size, digest, fields.get("warc-refers-to-target-uri")))
                if rows:
                    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list("abcde")
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, READ)


def convert_archives(archives: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Convert ARC archives given as (path, content) to WARC in ``folder``, and read that back.

    Archives without records, and null ones, add nothing. A damaged archive stops the job with
    the place of the damage. Equal captures in several archives are all kept.
    """
    write_warc(captures(archives), folder, least_bytes)
    return read_warc(archives.sparkSession, folder)
