"""Read WARC web archives (ISO 28500), parse their records and canonicalize URLs."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[a-z_]*", "gclid", "fbclid", "msclkid")

_BLANK_LINE = "\r\n\r\n"
_URL = (
    r"^(?:([a-zA-Z][a-zA-Z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})\s*$")
_BYTES_PER_BATCH = 16 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with its ``file`` and raw ``record``.

    Files may be uncompressed or gzipped, up to 2 GB each, and Spark reads one per task. Bytes
    between records are skipped. A corrupt file yields the records before the corruption, followed
    by a null record.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(_iter_records(content.as_buffer())):
                    files = pa.repeat(file, len(records))
                    yield pa.record_batch(
                        {"file": files, "record": pa.array(records, pa.binary())}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_archives, "file string, record binary")


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    )
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                lines = [line]
                while lines[-1].strip():
                    lines.append(stream.readline())
                header = b"".join(lines)
                length_match = _CONTENT_LENGTH.search(header)
                yield header + stream.read(int(length_match[1]) if length_match else 0)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record or b"")
        if batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into columns. Missing or malformed fields are null.

    Returns:
        ``record_id``, ``warc_type``, ``target_uri``, ``date``, ``profile``, ``payload_digest``,
        ``truncated`` (flagged as truncated, or shorter than its declared length), ``http_status``,
        ``http_headers`` (an array of ``name`` and ``value`` structs) and the undecoded ``payload``.
    """

    def get_header(column: str) -> Column:
        return F.substring_index(F.col(column).cast("string"), _BLANK_LINE, 1)

    def get_body(column: str, header_column: str, *length: Column) -> Column:
        return F.substr(
            column, F.octet_length(header_column) + len(_BLANK_LINE) + 1, *length
        )

    def get_field(name: str) -> Column:
        matches = F.regexp_extract_all(
            "fields", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*\S)")
        )
        return F.get(matches, 0)

    df = raw_records.select("record", get_header("record").alias("warc_head"))
    df = df.withColumn("fields", _unfold_headers("warc_head"))
    df = df.withColumn("length", get_field("Content-Length").try_cast("int"))
    df = df.withColumn("block", get_body("record", "warc_head", F.col("length")))
    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    df = df.withColumn("http_head", F.when(is_http, get_header("block")))
    record_parts = F.struct(
        "fields",
        _unfold_headers("http_head").alias("http_fields"),
        F.coalesce(F.octet_length("block") < F.col("length"), F.lit(True)).alias(
            "is_short"
        ),
        F.coalesce(get_body("block", "http_head"), "block").alias("payload"),
    )
    # The generator blocks predicate pushdown, so each record is split once instead of once per use.
    df = df.select(F.inline(F.array(record_parts)))

    def parse_header_line(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    header_lines = F.regexp_extract_all("http_fields", F.lit(r"\n([^\s:]+:[^\r\n]*)"))
    return df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        F.rtrim(get_field("WARC-Date"), F.lit("Z"))
        .try_cast("timestamp_ntz")
        .alias("date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        (get_field("WARC-Truncated").isNotNull() | F.col("is_short")).alias(
            "truncated"
        ),
        F.regexp_extract("http_fields", r"^\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        F.transform(header_lines, parse_header_line).alias("http_headers"),
        "payload",
    )


def _unfold_headers(header_column: str) -> Column:
    """Convert headers to valid UTF-8 and join each continuation line to the previous line."""
    text = F.make_valid_utf8(header_column)
    return F.replace(
        F.replace(text, F.lit("\r\n "), F.lit(" ")), F.lit("\r\n\t"), F.lit(" ")
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical URL used for archive indexing, or null if the URL has no host.

    Removes ``http://`` or ``https://``, credentials, ``www.``, the default port, empty and dot
    segments, tracking parameters and the fragment. Lowercases the host and sorts the remaining
    query parameters.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL, n) for n in range(1, 5)
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    def normalize_host(default_port: int) -> Column:
        return F.regexp_replace(F.lower(host), rf"^www\.|\.?(:({default_port})?)?$", "")

    ignore_regex = f"^((?i:{'|'.join(TRACKING_PARAMETERS)})(=.*)?)?$"
    params = F.sort_array(
        F.filter(F.split(query, "&"), lambda param: ~param.rlike(ignore_regex))
    )
    canonical = F.concat(
        F.regexp_replace(F.concat(F.lower(scheme), F.lit("://")), "^(https?)?://", ""),
        F.when(F.lower(scheme) == "https", normalize_host(443)).otherwise(
            normalize_host(80)
        ),
        F.aggregate(F.split(path, "/"), F.lit(""), resolve_segment),
        F.rtrim(F.concat(F.lit("?"), F.array_join(params, "&")), F.lit("?")),
    )
    return F.when(host != "", canonical)
