"""Web archives in WARC format, each record compressed with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, as the .warc.zst format
asks, and goes on with one frame per record.  Spark's text writer writes the frames, with
an empty skippable frame for a line break, so archives land on any storage Spark reaches,
and a lost task's output is written again.  The writer names the files ``part-*.txt``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areatiers.llm.tables import stored

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 112_640
# Payloads shorter than this are stored again: a revisit record would hardly be smaller.
MIN_REVISIT_BYTES = 1000
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def record_uri(page) -> str:
    return f"<urn:x-page:{'' if page is None else quote(str(page), safe='')}>"


def record(page, url: str | None, payload: bytes, written: str, refers_to=None, revisit: bool = False) -> bytes:
    """One WARC record; a revisit has headers only and names the record with its payload."""
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = HTTP_HEADER % len(payload) + (b"" if revisit else payload)
    target = quote(url, safe="".join(map(chr, range(33, 127)))) if url else record_uri(page)[1:-1]
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_uri(page)}",
               f"WARC-Date: {written}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{sha1}"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {record_uri(refers_to)}"]
    headers += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary of what records share; of their headers alone where there are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return record(0, None, b"", "2000-01-01T00:00:00Z")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   sample_records: int = 1000, sample_chars: int = 32_000) -> None:
    """Write one record per row of ``pages`` to archives in the new folder ``path``.

    Of rows with equal payloads of at least 1000 bytes, the one with the greatest id keeps
    the payload and the others become revisit records that refer to it.  A null payload is
    empty; a null url is replaced by the record's own id; a null id is an empty one.  Rows
    that repeat the id that keeps the payload all store it.  The dictionary comes from at
    most ``sample_records`` rows of up to ``sample_chars`` characters, chosen by a hash of
    their payloads.  An empty table gives an empty folder.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digest = F.sha1(F.col("payload").cast("binary"))
    long = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    copies = stored(long.groupBy(digest.alias("digest")).agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "first"), "payload_copies")
    sample = (rows.where(F.length("payload") <= sample_chars).withColumn("order", F.xxhash64("payload"))
              .orderBy("order", "id").limit(sample_records).drop("order").toArrow())
    dictionary = train_dictionary([record(*row, written) for row in zip(*(sample[c].to_pylist() for c in sample.column_names[:2]),
                                                                       (p.encode() for p in sample["payload"].to_pylist()))])

    def compress(batches):
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        begun = False
        for batch in batches:
            frames = [] if begun or not len(batch) else [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]
            begun = begun or bool(len(batch))
            for page, url, text, first, revisit in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "first", "revisit"))):
                frames.append(writer.compress(record(page, url, text.encode(), written, first, revisit)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    marked = (rows.withColumn("digest", digest).join(copies, "digest", "left").drop("digest")
              .withColumn("revisit", F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))))
    frames = marked.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def parse_records(archive: bytes):
    """(headers, payload) of every record; the payload of a revisit is None."""
    kind, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size]) if kind == DICTIONARY_FRAME else None
    source = io.BytesIO(archive)
    source.seek(8 + size if dictionary else 0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record must begin with its version")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        body = stream.read(int(headers["content-length"]))
        stream.read(4)
        http, _, payload = body.partition(b"\r\n\r\n")
        headers["payload-bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
        yield headers, None if headers["warc-type"] == "revisit" else payload


def page_of(uri: str | None) -> str | None:
    return unquote(uri[len("<urn:x-page:"):-1]) or None if uri else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: ``page``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_sha1`` (hex) and, if asked for, ``payload`` (null for revisits).

    Ids come back as text.  A payload that doesn't match its record's digest is an error.
    """
    def read(batches):
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for headers, payload in parse_records(archive.as_py()):
                    sha1 = base64.b32decode(headers["warc-payload-digest"].partition(":")[2])
                    if payload is not None and hashlib.sha1(payload).digest() != sha1:
                        raise ValueError(f"damaged payload in {headers['warc-record-id']}")
                    rows.append((page_of(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
                                 page_of(headers.get("warc-refers-to")), headers["payload-bytes"], sha1.hex(), payload if payloads else None))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    def table(rows):
        types = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
        names = ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_sha1", "payload"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = archives.mapInArrow(read, "page string, url string, record_type string, refers_to string, "
                                      "payload_bytes long, payload_sha1 string, payload binary")
    return found if payloads else found.drop("payload")
