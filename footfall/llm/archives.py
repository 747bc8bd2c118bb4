"""Conversion of legacy ARC web archives to WARC, and reading of WARC files.

An ARC file starts with a version block that names the fields of its header
lines; each header line ends with the length of the bytes that follow it. WARC
wants what ARC doesn't have: record identifiers, typed records, ISO timestamps
and payload digests. These are derived from the ARC record alone, so converting
an archive again gives the same records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import saved

#: Fields of a header line before its length, by ARC version: URL, IP address, date, content type,
#: and in version 2 also result code, checksum, location, offset and file name.
ARC_FIELDS = {1: 4, 2: 9}
_ARC = "archive string, offset long, url string, ip string, date string, mime string, truncated boolean, http binary, payload binary"
_WARC = "record_id string, type string, date string, url string, payload_digest string, payload_length long, refers_to string, refers_to_url string, payload binary"
_BATCH_BYTES = 8 << 20
#: Archives are mostly kept in this form; reading takes plain files too.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: Smallest payload that a revisit record replaces.
REVISIT_BYTES = 1000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 200
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _plain(data: pa.Scalar) -> bytes:
    data = data.as_py()
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _http(body: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a response, with the empty line that ends it, and the payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, gap, payload = body.partition(b"\r\n\r\n")
    return head + gap, payload


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, without its version block."""
    at, fields = 0, ARC_FIELDS[1]
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        begin = at + len(line) + 1 + (data[at + len(line) : at + len(line) + 1] == b"\r")
        if line.startswith(b"filedesc://"):
            length = int(line.rsplit(b" ", 1)[1])
            name = line.split(b" ")[0][len(b"filedesc://") :].decode()
            fields = ARC_FIELDS[int(data[begin : begin + length].split(None, 1)[0])]
        else:
            url, *rest = line.rsplit(b" ", fields)
            length = int(rest[-1])
            texts = [x.decode("utf-8", "replace") for x in (url, *rest[:3])]
            yield (name, at, *texts, begin + length > len(data), *_http(data[begin : begin + length]))
        at = begin + length


def warc_records(data: bytes) -> Iterator[tuple]:
    """The records of one WARC file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        block = data[end + 4 : end + 4 + int(head["content-length"])]
        at = end + 4 + len(block)
        length = head.get("payload-length")
        yield (
            *(head.get(k) for k in ("warc-record-id", "warc-type", "warc-date", "warc-target-uri", "warc-payload-digest")),
            None if length is None else int(length),
            head.get("warc-refers-to"),
            head.get("warc-refers-to-target-uri"),
            _http(block)[1],
        )


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Whole files, each in one row: archives are cut to sizes that a task can hold."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files under path, of version 1 or 2; see `_ARC` for the columns.

    http is the response header, empty for other records. A record whose
    declared length goes beyond the file's end is marked truncated.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (r for name, data in zip(batch.column(0), batch.column(1)) for r in arc_records(name.as_py(), _plain(data)))
            yield from _batches(rows, _schema(_ARC))

    return _files(spark, path).mapInArrow(parse, _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under path; see `_WARC` for the columns."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches((r for data in batch.column(1) for r in warc_records(_plain(data))), _schema(_WARC))

    return _files(spark, path).mapInArrow(parse, _WARC)


def write_warc(records: DataFrame, path: str, newest: Column) -> None:
    """Write ARC records as WARC files, equal payloads once.

    Of records with the same payload of at least REVISIT_BYTES, the one with the
    greatest `newest` (then record id) keeps it; the others become revisits that
    refer to it. Shorter payloads always stay. Responses keep their HTTP
    header; records without one become resources. Payload-Length is an
    extension field, so that a revisit tells the size of what it left out.
    """
    hashed = F.sha1(F.concat_ws(" ", "archive", "offset", "url"))
    uuid = F.regexp_replace(hashed, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5")
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    rows = records.select(
        F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("record_id"),
        stamp.alias("stamp"), "url", "ip", "mime", "truncated", "http", "payload",
        F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"), newest.alias("newest"),
    )
    keeper = F.max(F.struct("newest", "record_id", "url", "stamp")).alias("keeper")
    shared = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(keeper, F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(saved(shared, "shared-payloads"), "digest", "left")
    again = F.col("keeper.record_id").isNotNull() & (F.col("keeper.record_id") != F.col("record_id"))
    web = F.octet_length("http") > 0
    block = F.concat(F.col("http").cast("string"), F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, "revisit").when(web, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("stamp")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("truncated"), field("WARC-Truncated", F.lit("length"))).otherwise(""),
        F.when(
            again,
            F.concat(
                field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                field("WARC-Refers-To", F.col("keeper.record_id")),
                field("WARC-Refers-To-Target-URI", F.col("keeper.url")),
                field("WARC-Refers-To-Date", F.col("keeper.stamp")),
            ),
        ).otherwise(""),
        field("Payload-Length", F.col("size").cast("string")),
        field("Content-Type", F.when(web, "application/http;msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n"),
    )
    rows.select(text.alias("value")).write.options(lineSep="\r\n", **GZIP).text(path)
