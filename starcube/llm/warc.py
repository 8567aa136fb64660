"""Convert legacy ARC archives to WARC 1.1, and read WARC files.

The conversion reads the ARC files twice. The first pass shuffles only digests, to find duplicate
payloads. The second writes every record, storing all but one capture of each duplicate payload as
revisit records. Payloads are shuffled only if there are too many duplicate digests to broadcast.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    first,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from starcube.llm.arc import read_arc
from starcube.llm.archive_files import (
    MAX_LINE_BYTES,
    Record,
    compute_warc_digest,
    read_archives,
    read_up_to,
    split_http_message,
    write_archives,
)
from starcube.llm.corpus import workspace
from starcube.operators.joins import lookup_counted, lookup_many
from starcube.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_WARC_SCHEMA = """
    offset bigint, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, headers map<string, string>, http_headers binary,
    payload binary
"""


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    precedence: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Convert the ARC files under `arc_path` to `.warc.gz` files in a new `warc_folder`.

    When intact responses share a payload of at least `min_revisit_bytes`, only the first by
    `precedence` stores it. `precedence` is a sort order over the columns of `read_arc`, with nulls
    first and ties broken by record id. The other responses become revisits of the first and keep
    their HTTP headers. Duplicate records are all written, and empty or very large payloads get no
    special handling. Headers that are blank in the ARC are omitted, and empty input produces no
    records.

    Returns the `file`, `offset` and `problem` of all corrupt input. Truncated records are written
    and marked as truncated; data without a readable header cannot be written.
    """
    records = read_arc(spark, arc_path)
    can_deduplicate = (col("record_type") == "response") & isnull("problem")
    can_deduplicate &= col("payload_bytes") >= min_revisit_bytes
    # Give every other record a unique key to avoid skewing them into a single task.
    dedup_key = when(can_deduplicate, col("payload_digest")).otherwise(col("record_id"))
    records = records.withColumn("payload_key", dedup_key)

    with workspace(spark, "warc") as scratch_dir:
        capture = struct(struct(*precedence).alias("rank"), "record_id", "url", "date")
        index = records.select(
            "file", "offset", "problem", "payload_key", capture.alias("capture")
        )
        index = materialize(index, scratch_dir)
        payload_stats = index.groupBy("payload_key").agg(
            F.min("capture").alias("original"), count("payload_key").alias("n_captures")
        )
        duplicate_payloads = materialize(
            payload_stats.where("n_captures > 1"), scratch_dir
        )
        readable_records = records.where(isnotnull("record_id"))
        with_originals = lookup_counted(
            readable_records,
            duplicate_payloads,
            ["payload_key"],
            "n_captures",
            ["record_id"],
            "left",
        )
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        serialized = with_originals.select(_serialize_record().alias("record"))
        write_archives(
            serialized,
            warc_folder,
            ".warc.gz",
            lambda n: _build_warcinfo_record(warc_folder, n, now),
        )
        return materialize(
            index.where(isnotnull("problem")).select("file", "offset", "problem")
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` as one row per record, with lowercase keys in `headers`.

    HTTP messages are split into `http_headers` and `payload`. Corrupt input does not fail the job
    but is reported in `problem`: "truncated", "bad_digest" for a block with a SHA-1 mismatch, one
    "bad_header" for any unparseable data between two records, or one "bad_gzip" for gzip members
    that cannot be decompressed.
    """
    return read_archives(spark, path, _parse_records, _WARC_SCHEMA)


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each record's id, type and `columns`, plus an `original` struct of those `columns`.

    `original` comes from the record that stores the payload. For a revisit, that is the referenced
    record, or null if it is missing. For any other record, it is the record itself.
    """
    df = materialize(records.select("record_id", "record_type", "refers_to", *columns))
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = df.where(~is_revisit).withColumn("original", struct(*columns))
    revisits = df.where(is_revisit)
    referenced_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    originals = non_revisits.join(referenced_ids, "record_id", "left_semi")
    originals = originals.groupBy(col("record_id").alias("refers_to"))
    originals = materialize(originals.agg(first("original").alias("original")))
    resolved = lookup_many(
        revisits, [(originals, ["refers_to"])], "left", row_id="record_id"
    )
    return non_revisits.unionByName(resolved).drop("refers_to")


def get_http_header(name: str) -> Column:
    """Extract a header's value from the `http_headers` column, or null if missing or empty."""
    text = decode("http_headers", "ISO-8859-1")
    return nullif(regexp_extract(text, rf"(?im)^\Q{name}\E:[ \t]*(.*)", 1), lit(""))


def _serialize_record() -> Column:
    """Serialize a `read_arc` row, joined with its payload's `original`, to WARC record bytes."""
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    is_http = col("record_type") == "response"
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise(col("record_type")),
        "WARC-Record-ID": _add_angle_brackets("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": _escape_uri("url"),
        "WARC-IP-Address": nullif(col("ip"), lit("0.0.0.0")),
        "WARC-Payload-Digest": col("payload_digest"),
        "WARC-Block-Digest": when(~is_revisit, col("block_digest")),
        "WARC-Truncated": when(col("problem") == "truncated", "unspecified"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _add_angle_brackets("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _escape_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "Content-Type": when(is_http, HTTP_RESPONSE_CONTENT_TYPE).otherwise(
            col("media_type")
        ),
        "Content-Length": (F.length("http_headers") + F.length(payload)).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    separator = lit(b"\r\n\r\n")
    return concat(header, separator, col("http_headers"), payload, separator)


def _add_angle_brackets(column: str) -> Column:
    return concat(lit("<"), col(column), lit(">"))


def _escape_uri(column: str) -> Column:
    return regexp_replace(regexp_replace(column, " ", "%20"), "\r", "%0D")


def _build_warcinfo_record(folder: str, file_number: int, date: str) -> bytes:
    block = "software: starcube\r\nformat: WARC File Format 1.1\r\n"
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{file_number}").urn
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}\r\n"
        f"Content-Type: application/warc-fields\r\nContent-Length: {len(block)}\r\n\r\n"
        f"{block}\r\n\r\n"
    ).encode()


def _parse_records(_name: str, stream: BinaryIO, _last: Record) -> Iterator[Record]:
    is_malformed = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        was_malformed = is_malformed
        is_malformed = not (length.isdecimal() and len(length) < 19)
        if is_malformed:
            if not was_malformed:
                yield {"offset": offset, "problem": "bad_header"}
            continue

        block = read_up_to(stream, int(length))
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http_message(block) if is_http else (b"", block)
        yield {
            "offset": offset,
            "record_id": _strip_angle_brackets(headers.get("warc-record-id")),
            "record_type": headers.get("warc-type"),
            "url": _strip_angle_brackets(headers.get("warc-target-uri")),
            "date": headers.get("warc-date"),
            "refers_to": _strip_angle_brackets(headers.get("warc-refers-to")),
            "payload_digest": headers.get("warc-payload-digest"),
            "headers": headers,
            "http_headers": http_headers,
            "payload": payload,
            "problem": _validate_block(
                block, int(length), headers.get("warc-block-digest", "")
            ),
        }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            headers[name] = value.strip()
    return headers


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri[0] + uri[-1] == "<>" else uri


def _validate_block(block: bytes, length: int, declared_digest: str) -> str | None:
    if len(block) < length:
        return "truncated"
    can_verify = (
        declared_digest.startswith("sha1:")
        and len(declared_digest) == len("sha1:") + 32
    )
    return (
        "bad_digest"
        if can_verify and declared_digest != compute_warc_digest(block)
        else None
    )
