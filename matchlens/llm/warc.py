"""Web archives (WARC): writing pages, normalising whole-file gzip streams, reading records by offset.

An archive that was compressed as one gzip stream can only be read from its
start.  The normaliser inflates each such stream once, rewrites every record as
a gzip member of its own, and returns a sidecar index with each record's archive,
offset and length, so that any record can be read alone.  A task holds one
record at a time.  New archives have a name of their own per attempt and the
index names only those of finished tasks, so lost executors leave no wrong rows.

Null page text is an empty payload; a page without an id gets a random record id,
and one without an address no target.  Empty folders give an empty index.  A
stream that breaks off gives the records that are complete.  Archives lie where
both Spark and ``pyarrow.fs`` can reach them (a shared mount, HDFS or an object
store).
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Payloads below this size are stored again instead of referring to an equal one.
REVISIT_BYTES = 1000
INDEX = "archive string, offset long, length long, record_id string, record_type string, uri string"
RECORD = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC records, one gzip stream per file.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest id is stored as a response and the others as revisits of it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    stored = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    stored = stored.withColumn("size", F.octet_length("html"))
    held = stored.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")
    stored = stored.join(held, "digest", "left")
    revisit = F.coalesce((F.col("size") >= REVISIT_BYTES) & (F.col("kept") != F.col("page_id")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:"), F.coalesce(F.concat(F.lit("page:"), "page_id"), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "kept", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = stored.select(F.concat(lines, F.lit(END), block).alias("record"))
    # Two line ends close a record, so the text writer's files are valid archives.
    records.write.option("lineSep", END).option("compression", "gzip").text(folder)


def store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def split_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of every record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        raw = [line]
        while (line := stream.readline()).strip():
            raw.append(line)
        fields = headers(iter(raw[1:]))
        block = stream.read(int(fields.get("content-length", 0)))
        yield fields, b"".join(raw) + b"\r\n" + block + END.encode()


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 3) -> DataFrame:
    """Rewrite the archives under ``source`` into ``target`` record by record; return the index of what was written."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    names = [field.split()[0] for field in INDEX.split(", ")]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
            there, out = store(archive)
            there.create_dir(out.rpartition("/")[0], recursive=True)
            here, name = store(path)
            rows, offset = [], 0
            with here.open_input_file(name) as packed, there.open_output_stream(out, compression=None) as written:
                records = split_records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 20))
                while True:
                    try:
                        fields, record = next(records)
                    except (StopIteration, EOFError):
                        break
                    squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
                    member = squeeze.compress(record) + squeeze.flush()
                    written.write(member)
                    rows.append((archive, offset, len(member), fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri")))
                    offset += len(member)
            for start in range(0, len(rows), 10_000):
                columns = zip(*rows[start : start + 10_000], strict=True)
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    # A stream can't be split, so each is a task's work.
    index = files.repartitionByRange(max(1, files.count()), "path").mapInArrow(rewrite, INDEX)
    index.write.parquet(f"{target}/index")
    return spark.read.schema(index.schema).parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, each read alone at its offset.

    ``payload_digest`` is computed from the payload; of a revisit, which has
    none, digest and size are those it states for the full payload.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [*[pa.string()] * 4, pa.binary(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows, held = [], 0
            for at in batch.to_pylist():
                if at["archive"] != opened:
                    there, name = store(at["archive"])
                    opened, file = at["archive"], there.open_input_file(name)
                file.seek(at["offset"])
                record = io.BytesIO(zlib.decompress(file.read(at["length"]), 31))
                record.readline()
                fields = headers(iter(record.readline, b""))
                block = io.BytesIO(record.read(int(fields["content-length"])))
                http = headers(iter(block.readline, b""))
                payload = block.read()
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if fields["warc-type"] == "revisit":
                    payload, size = None, int(http["content-length"])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), payload, size, digest))
                held += len(payload or b"")
                if held > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD)
