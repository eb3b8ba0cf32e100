"""Convert legacy ARC web archives to WARC, and read WARC files back.

An ARC file starts with a version block, whose number says which fields the
header line of every record has; the last field is the record's length in
bytes.  Each record becomes a WARC record with an identifier made from what it
holds, so converting an archive twice gives the same identifiers.  A payload
captured before becomes a ``revisit`` that names its first capture.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.intermediate import SHUFFLE_CLEANUP, saved, settings

# Fields of a record's header line by version of the archive.
FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
RECORDS_PER_FILE = 2000

PARSED = "record_id string, kind string, uri string, ip string, date string, type string, digest string, n_bytes long, head binary, payload binary"
READ = "record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long, refers_to string, refers_to_date string, payload binary"


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record; a record cut off by the end of the file is returned as far as it goes."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at, version = 0, None
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        values = data[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(values[-1])
        block = data[end + 1 : end + 1 + length]
        if version is None:
            version = int(block.split(maxsplit=1)[0])
        fields = FIELDS[1 if at == 0 and len(values) == len(FIELDS[1]) else version]
        # An address may hold spaces; the other fields don't.
        spare = len(values) - len(fields)
        values = [" ".join(values[: spare + 1]), *values[spare + 1 :]]
        yield dict(zip(fields, values, strict=True)), block
        at = end + 1 + length


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = [f.split() for f in PARSED.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(), strict=True):
            rows = []
            for place, (fields, block) in enumerate(arc_records(content or b"")):
                day = fields["date"] + "00000101000000"[len(fields["date"]) :]
                date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
                web = block.startswith(b"HTTP/")
                kind = "warcinfo" if fields["url"].startswith("filedesc:") else "response" if web else "resource"
                cut = block.find(b"\r\n\r\n") + 4 if web and b"\r\n\r\n" in block else 0
                digest = digest_of(block[cut:])
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {place} {fields['url']} {date} {digest}")
                rows.append((f"<urn:uuid:{name}>", kind, fields["url"], fields["ip"], date, fields["type"], digest, len(block) - cut, block[:cut], block[cut:]))
            if rows:
                columns = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), schema, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in schema])


def convert_archives(archives: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Write ARC ``archives`` (``path`` and ``content``, as Spark's binary file reader gives them) as WARC files.

    Of web records with equal payloads of at least ``smallest_revisit`` bytes
    the earliest is a response (ties: the smallest identifier) and the others
    revisit it.  Empty archives give no records.
    """
    records = saved(archives.select("path", "content").mapInArrow(_parse, PARSED), "archive-records")
    first = F.min(F.struct("date", "record_id", "uri")).alias("first")
    repeated = (
        records.where((F.col("kind") == "response") & (F.col("n_bytes") >= smallest_revisit))
        .groupBy("digest")
        .agg(first, F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    again = F.expr(f"kind = 'response' AND n_bytes >= {smallest_revisit} AND first.record_id <> record_id")
    again = F.coalesce(again, F.lit(False))
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    http = F.when(F.octet_length("head") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("type"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.col("kind"))),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("X-Payload-Length", F.col("n_bytes")),
        F.when(
            again,
            F.concat(
                field("WARC-Profile", F.lit(REVISIT)),
                field("WARC-Refers-To", F.col("first.record_id")),
                field("WARC-Refers-To-Target-URI", F.col("first.uri")),
                field("WARC-Refers-To-Date", F.col("first.date")),
            ),
        ).otherwise(""),
        field("Content-Type", http),
        field("Content-Length", F.octet_length("head") + F.octet_length(body)),
        F.lit("\r\n"),
    )
    lines = records.join(repeated, "digest", "left").select(F.concat(header.cast("binary"), "head", body).cast("string"))
    with settings(archives.sparkSession, {SHUFFLE_CLEANUP: "true"}):
        writer = lines.write.option("lineSep", END).option("compression", "gzip")
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and block of every record of an unpacked WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(fields["content-length"]) + len(END)
        yield fields, data[start : at - len(END)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in warc_records(gzip.decompress(content.as_py())):
                web = fields["content-type"].startswith("application/http")
                payload = block[block.find(b"\r\n\r\n") + 4 :] if web else block
                digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["x-payload-length"])
                if fields["warc-type"] == "revisit":
                    payload = None
                elif (digest_of(payload), len(payload)) != (digest, size):
                    raise ValueError(f"damaged record {fields['warc-record-id']}")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], digest, size,
                             fields.get("warc-refers-to"), fields.get("warc-refers-to-date"), payload))
            if rows:
                kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.string(), pa.binary()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in READ.split(", ")])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files that :func:`convert_archives` wrote; a revisit's payload is null.

    Payloads are checked against their declared length and digest.
    """
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInArrow(_read, READ)
