"""Read ARC files (versions 1 and 2) as equivalent WARC records."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from starcube.llm.archive_files import (
    MAX_LINE_BYTES,
    Record,
    compute_warc_digest,
    read_archives,
    read_up_to,
    split_http_message,
)

# Header patterns by version. Old crawlers left spaces in URLs and media types, and truncated dates.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<media_type>.{0,200}?)"
)
_V2_FIELDS_PATTERN = (
    r"(?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) (?:\S+)"
)
_LENGTH_PATTERN = r"(?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(f"{_COMMON_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII),
    2: re.compile(
        f"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} {_LENGTH_PATTERN}", re.ASCII
    ),
}

_ARC_SCHEMA = """
    offset bigint, arc_version int, record_id string, record_type string, url string, ip string,
    date string, media_type string, status string, checksum string, location string,
    http_headers binary, payload binary, payload_bytes bigint, payload_digest string,
    block_digest string
"""


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under `path` as one row per record, adding the fields WARC requires.

    A file's version block determines its header format, and each record is read to the length
    declared in its header, regardless of content. `status`, `checksum` and `location` are null in
    version 1. `record_id` is a deterministic UUID derived from the file and offset, and `date` is
    in ISO 8601 format. `record_type` is "response" for a captured HTTP response, "metadata" for a
    version block and "resource" otherwise.

    Corrupt input is reported in `problem` instead of failing the job. An incomplete record is
    marked "truncated". A run of invalid header lines yields one "bad_header" row, and parsing
    resumes at the next valid header. Corrupt gzip data yields "bad_gzip", and only the affected
    members are lost. Without a version block, the version is inferred from the first header. An
    empty file yields no rows.
    """
    return read_archives(spark, path, _parse_records, _ARC_SCHEMA)


def _parse_records(name: str, stream: BinaryIO, last: Record) -> Iterator[Record]:
    version = last.get("arc_version")
    is_resyncing = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        is_version_block = line.startswith(b"filedesc:")
        # The version is unknown in the version block's own header, and that block may be missing.
        candidate_versions = (2, 1) if is_version_block or not version else (version,)
        header = next(
            filter(
                None,
                (_parse_header(line, candidate) for candidate in candidate_versions),
            ),
            None,
        )
        if not header and not is_resyncing:
            yield {"offset": offset, "problem": "bad_header"}
        is_resyncing = not header
        if is_resyncing:
            continue

        length = int(header.pop("length"))
        version = header["arc_version"]
        block = read_up_to(stream, length)
        if is_version_block:
            version = 2 if block.startswith(b"2 ") else 1
        is_http = block.startswith(b"HTTP/")
        http_headers, payload = split_http_message(block) if is_http else (b"", block)
        non_http_type = "metadata" if is_version_block else "resource"
        yield header | {
            "offset": offset,
            "arc_version": version,
            "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{offset}").urn,
            "record_type": "response" if is_http else non_http_type,
            "http_headers": http_headers,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": compute_warc_digest(payload),
            "block_digest": compute_warc_digest(block),
            "problem": "truncated" if len(block) < length else None,
        }


def _parse_header(line: bytes, version: int) -> Record | None:
    """Parse a header line, mapping empty and "-" fields to None. Return None if it is invalid."""
    match = HEADER_PATTERNS[version].fullmatch(line.decode(errors="replace"))
    if not match:
        return None
    try:
        timestamp = datetime.fromisoformat(
            f"{match['date'][:8]}T{match['date'][8:]:0<6}"
        )
    except ValueError:
        return None
    fields = {
        name: None if value in ("", "-") else value
        for name, value in match.groupdict().items()
    }
    return fields | {"date": f"{timestamp.isoformat()}Z", "arc_version": version}
