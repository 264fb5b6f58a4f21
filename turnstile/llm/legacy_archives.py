"""Converter from legacy ARC web archives to WARC, and a reader for the result.

An ARC file opens with a version block whose last line names the fields of
every record's header line, so both versions of the format (5 and 10 fields)
parse alike; the last field is the record's length. The converter makes what
WARC wants and ARC lacks: record ids, ISO timestamps, record types and digests.
Records with equal payloads become one response and revisits that refer to it.

Old archives are often damaged. What can't be read becomes a row that says so,
and reading goes on at the next record header.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import reliable_checkpoint, work_folder

RECORD_SCHEMA = ("record_id string, url string, ip string, date string, http string, payload binary, "
                 "digest string, n_bytes long, key long, mime string, problem string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


VERSION_1_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
RECORD_HEADER = re.compile(rb"^[A-Za-z][\w+.-]*:[^\n]* \d{8,14} [^\n]*\d\r?\n", re.MULTILINE)
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
SIZE_CLASSES = (0, 1 << 20, 1 << 25, 1 << 31)
LARGEST_FILE = 1 << 30


def _http_parts(block: memoryview) -> tuple[bytes, memoryview]:
    """The HTTP head, with its blank line, and the payload; a block without a head is all payload.

    Old servers often ended lines with a bare line feed.
    """
    if bytes(block[:5]) != b"HTTP/":
        return b"", block
    blank = BLANK_LINE.search(block)
    end = blank.end() if blank else len(block)
    return bytes(block[:end]), block[end:]


def header_value(head: str, name: str) -> str | None:
    """The value of one header line, whatever the name's case."""
    for line in head.splitlines()[1:]:
        found, colon, value = line.partition(":")
        if colon and found.strip().lower() == name.lower():
            return value.strip()
    return None


def _unpack(content: bytes) -> tuple[bytes, list[tuple[int, str]]]:
    """The content of a gzip file and what was wrong at which byte; a damaged member is left out whole."""
    view, out, problems, at = memoryview(content), [], [], 0
    while at >= 0 and content.startswith(b"\x1f\x8b", at):
        member, parts, start = zlib.decompressobj(31), [], at
        try:
            while not member.eof and at < len(content):
                parts.append(member.decompress(view[at:at + 65536]))
                at = min(at + 65536, len(content)) - len(member.unused_data)
            if not member.eof:
                raise zlib.error("cut short")
            out += parts
        except zlib.error as e:
            problems.append((start, f"unreadable gzip member: {e}"))
            at = content.find(b"\x1f\x8b\x08", start + 1)
    return b"".join(out), problems


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], memoryview, str | None]]:
    """(offset, header fields by name, block, problem) of each record after the version block; plain or gzipped files.

    A place that can't be read gives no fields, an empty block and its problem.
    """
    empty = memoryview(b"")
    if content[:2] == b"\x1f\x8b":
        content, problems = _unpack(content)
        for at, problem in problems:
            yield -1 - at, {}, empty, problem  # below 0, as offsets of records count unpacked bytes
    view, at, names = memoryview(content), 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:min(end, at + 65536)].decode("utf-8", "replace").strip("\r")
        if not line:  # records are parted by a line break
            at = end + 1
            continue
        count = len(names) if names else 5 if len(line.split(" ")) < 10 else 10
        values = line.rsplit(" ", count - 1)
        start, problem = end + 1, None
        if len(values) != count or not re.fullmatch("[0-9]{1,18}", values[-1]):
            problem = f"no record header: {line[:80]!r}"
        elif start + int(values[-1]) > len(content):
            problem = f"record cut short: {line[:80]!r}"
        if problem:
            yield at, {}, empty, problem
            following = RECORD_HEADER.search(content, start)
            at = following.start() if following else len(content)
            continue
        block = view[start:start + int(values[-1])]
        if values[0].startswith("filedesc:"):
            about = bytes(block).decode("utf-8", "replace").splitlines()
            names = about[1].strip().split(" ") if len(about) > 1 else None
        else:
            yield at, dict(zip(names or VERSION_1_FIELDS, values)), block, None
        at = start + len(block)


def read_arc(files: DataFrame, key_header: str) -> DataFrame:
    """The records of ARC files given as (path, content) rows, as Spark's binaryFile source returns them.

    `key` is the integer in the HTTP header `key_header`, or null. Places that
    can't be read are rows with a `problem`, which is null for records.
    A file without records gives no rows.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for at, fields, block, problem in arc_records(content.as_py()):
                    http, payload = _http_parts(block)
                    head = http.decode("latin-1")
                    key = header_value(head, key_header) or ""
                    rows.append({
                        "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py()}#{at}")), "url": fields.get("URL"),
                        "ip": fields.get("IP-address"), "date": fields.get("Archive-date"),
                        "mime": fields.get("Content-type"), "problem": problem, "http": head, "payload": bytes(payload),
                        "digest": hashlib.sha256(payload).hexdigest(), "n_bytes": len(payload),
                        "key": int(key) if key.lstrip("-").isdigit() else None})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[t])
                        for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
    return files.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def write_warc(records: DataFrame, folder: str, revisit_bytes: int = 100, file_bytes: int = 32 << 20) -> None:
    """Write records as returned by `read_arc` to WARC 1.1 files of about `file_bytes` in `folder`.

    Of records with equal payloads of at least `revisit_bytes`, the one with the
    smallest key is the response (records without a key come last, then the
    record id decides); the others are revisits, which keep their HTTP head but
    not the payload. A record without an HTTP head keeps the content type of its
    ARC header, and is a resource unless it is a DNS answer. Rows with a problem
    are left out. Large records go to files of their own, so that no file outgrows
    what Spark can read.
    """
    records = records.where("problem IS NULL")
    size = F.col("n_bytes") + F.length("http")
    seen = reliable_checkpoint(records.select("record_id", "digest", "n_bytes", "key", "url", "date", size.alias("size")))
    mean, largest = seen.agg(F.coalesce(F.avg("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    order = F.struct(F.col("key").isNull(), "key", "record_id", "url", "date")
    firsts = seen.where(F.col("n_bytes") >= revisit_bytes).groupBy("digest") \
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = seen.where(F.col("n_bytes") >= revisit_bytes).join(firsts, "digest").where("record_id != first.record_id") \
        .select("record_id", F.col("first.record_id").alias("origin"), F.col("first.url").alias("origin_url"),
                F.col("first.date").alias("origin_date"))
    table = work_folder(records.sparkSession, "archive-revisits")
    revisits.write.parquet(table)  # read back, its size is known, and payloads stay where they are if it is small
    revisits = records.sparkSession.read.parquet(table)

    def iso(date: str):
        return F.date_format(F.try_to_timestamp(F.col(date), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def line(name: str, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))  # null, and so left out, if the value is

    def urn(column: str):
        return F.concat(F.lit("<urn:uuid:"), F.col(column), F.lit(">"))

    again, http = F.col("origin").isNotNull(), F.encode("http", "ISO-8859-1")
    headed = F.col("http") != ""
    known = headed | F.coalesce(F.col("url").startswith("dns:"), F.lit(False))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    head = F.concat_ws(
        "", F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, F.lit("revisit")).when(known, F.lit("response"))
                                  .otherwise(F.lit("resource"))),
        line("WARC-Record-ID", urn("record_id")), line("WARC-Target-URI", F.col("url")), line("WARC-Date", iso("date")),
        line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", urn("origin")), line("WARC-Refers-To-Target-URI", F.col("origin_url")),
        line("WARC-Refers-To-Date", iso("origin_date")), line("WARC-Profile", F.when(again, F.lit(REVISIT_PROFILE))),
        line("Content-Type", F.when(headed, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    lines = records.join(revisits, "record_id", "left") \
        .select(size.alias("size"), F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value"))
    for above, most in zip(SIZE_CLASSES, SIZE_CLASSES[1:]):
        if above and largest < above:
            break
        per_file = min(file_bytes / (mean + 1000), LARGEST_FILE / (min(most, largest) + 1000))
        lines.where((F.col("size") >= above) & (F.col("size") < most)).select("value") \
            .write.mode("append" if above else "error").option("maxRecordsPerFile", max(1, int(per_file))) \
            .option("lineSep", "\r\n\r\n").text(folder)  # two line breaks end every record


def warc_records(content: bytes) -> Iterator[tuple[str, memoryview]]:
    """(header lines, block) of each record of an uncompressed WARC file."""
    view, at = memoryview(content), 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        head = content[at:end].decode("utf-8")
        start = end + 4
        at = start + int(header_value(head, "Content-Length")) + 4
        yield head, view[start:at - 4]


def read_warc(spark: SparkSession, folder: str, key_header: str) -> DataFrame:
    """(record_id, record_type, origin, url, date, n_bytes, digest, key) of every record in a folder of WARC files.

    n_bytes and digest are measured on the stored payload; a revisit has none
    and takes both from the record it refers to (`origin`).
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for head, block in warc_records(content.as_py()):
                    http, payload = _http_parts(block)
                    key, kind = header_value(http.decode("latin-1"), key_header) or "", header_value(head, "WARC-Type")
                    origin = header_value(head, "WARC-Refers-To")
                    rows.append((header_value(head, "WARC-Record-ID")[10:-1], kind, origin and origin[10:-1],
                                 header_value(head, "WARC-Target-URI"), header_value(head, "WARC-Date"),
                                 None if origin else len(payload), None if origin else hashlib.sha256(payload).hexdigest(),
                                 int(key) if key.lstrip("-").isdigit() else None))
                columns = zip(*rows) if rows else [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    text = ("record_id", "record_type", "origin", "url", "date")
    schema = pa.schema([(n, pa.string()) for n in text] + [("n_bytes", pa.int64()), ("digest", pa.string()), ("key", pa.int64())])
    found = reliable_checkpoint(
        spark.read.format("binaryFile").load(folder).select("content")
        .mapInArrow(parse, ", ".join(f"{n} string" for n in text) + ", n_bytes long, digest string, key long"))
    stored = found.where("origin IS NULL")
    again = found.where("origin IS NOT NULL").drop("n_bytes", "digest").join(
        stored.select(F.col("record_id").alias("origin"), "n_bytes", "digest", F.col("key").alias("origin_key")), "origin")
    return stored.withColumn("origin_key", F.lit(None).cast("long")).unionByName(again)
