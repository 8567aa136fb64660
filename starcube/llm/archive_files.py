"""Read and write web archive files on any file system that Spark supports."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcube.llm.arrays import split_batches
from starcube.sources import files

Record = dict[str, Any]
# A parser takes a file name, a byte stream, and the last record parsed earlier in the same file.
Parser = Callable[[str, BinaryIO, Record], Iterable[Record]]

BATCH_BYTES = 8 << 20
MAX_LINE_BYTES = 1 << 20
# A gzip member ends with its little-endian uncompressed size, so this limit makes its last byte 0.
_MAX_MEMBER_BYTES = (1 << 24) - 1
_GZIP_MAGIC = b"\x1f\x8b\x08"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. `gzip.open` would copy a large buffer for each member.

    Reading begins at offset `start` in `compressed`, and decompressed offsets begin at `position`.
    `member_start` and `member_position` are the current member's compressed and decompressed offsets.
    """

    STEP = 4096

    def __init__(self, compressed: bytes, start: int, position: int):
        self.member_start = start
        self.member_position = position
        self._size = len(compressed)
        self._packed = memoryview(compressed)[start:]
        self._member = None
        self._position = position

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (self._packed or self._member):
            decompressor = self._member or zlib.decompressobj(wbits=31)
            chunk = self._packed[: self.STEP]
            decompressed = decompressor.decompress(chunk, len(buffer))
            if not (chunk or decompressed or decompressor.eof):
                raise EOFError("the last gzip member is cut short")
            unconsumed = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._packed = self._packed[len(chunk) - len(unconsumed) :]
            self._member = None if decompressor.eof else decompressor
            if decompressor.eof:
                self.member_start = self._size - len(self._packed)
                self.member_position = self._position + len(decompressed)
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)


def read_archives(
    spark: SparkSession, path: str, parser: Parser, columns_ddl: str
) -> DataFrame:
    """Parse the plain or gzipped files under `path` into `file`, `columns_ddl` and `problem`.

    A task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it record by
    record. Corrupt gzip data yields one row with `problem` set to "bad_gzip", and parsing resumes
    at the next gzip member.
    """
    schema = StructType.fromDDL(f"file string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, estimated_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in _iter_archive_records(file_path, content.as_py(), parser):
                    rows.append(record | {"file": file_path})
                    estimated_bytes += 1000 + len(record.get("payload", b""))
                    if estimated_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "content").mapInArrow(parse_partition, schema)


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    suffix: str,
    make_header: Callable[[int], bytes],
    compression_level: int = 3,
) -> None:
    """Write the binary `record` column to a new `output_dir`, one file per partition.

    File n starts with the record `make_header(n)`. Each record is gzipped separately so that
    readers can seek to it. Spark's text writer is used because its committer discards the output
    of failed task attempts. The NUL line separator it appends replaces each member's last byte.
    """

    def compress_record(record: bytes) -> bytes:
        chunks = (
            record[offset : offset + _MAX_MEMBER_BYTES]
            for offset in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        return b"".join(
            gzip.compress(chunk, compression_level, mtime=0) for chunk in chunks
        )[:-1]

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(split_batches(batches, "record")):
            header_records = (
                [] if batch_index else [make_header(TaskContext.get().partitionId())]
            )
            members = [
                compress_record(record)
                for record in header_records + batch["record"].to_pylist()
            ]
            yield pa.record_batch({"member": members})

    members_df = records_df.select("record").mapInArrow(
        compress_partition, "member binary"
    )
    members_df.select(col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    for file_name in files.list_names(records_df.sparkSession, output_dir):
        if file_name.endswith(".txt"):
            part_path = f"{output_dir}/{file_name}"
            files.move_file(
                records_df.sparkSession,
                part_path,
                part_path.removesuffix(".txt") + suffix,
            )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes, in chunks so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    separator = _END_OF_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def compute_warc_digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _iter_archive_records(
    file_path: str, content: bytes, parser: Parser
) -> Iterator[Record]:
    if not content.startswith(_GZIP_MAGIC[:2]):
        yield from parser(file_path, io.BytesIO(content), {})
        return
    start = 0
    position = 0
    last_record = {}
    is_resyncing = False
    while start >= 0:
        reader, pending = _GzipMemberReader(content, start, position), []
        try:
            # A member's checksum follows its record, so buffer each record until the next is parsed.
            for record in parser(file_path, io.BufferedReader(reader), last_record):
                if "payload" in record:
                    yield from pending
                    last_record, pending, is_resyncing = record, [], False
                pending.append(record)
            start = -1
        except (EOFError, zlib.error):
            pending = [
                record
                for record in pending
                if record["offset"] != reader.member_position
            ]
            if not is_resyncing:
                pending.append(
                    {"offset": reader.member_position, "problem": "bad_gzip"}
                )
            # A truncated member only fails after consuming later members, so those must be re-read.
            start = content.find(_GZIP_MAGIC, reader.member_start + 1)
            position, is_resyncing = reader.tell(), True
        yield from pending
