"""Write pages to WARC files and read WARC records with their offsets and digests.

Files may be uncompressed, or gzipped per file or per record. Offsets are byte positions in the
uncompressed content. Corrupt data never fails a scan: it is reported as a malformed record, and
parsing resumes at the next record.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    replace,
    substr,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.sources.files import Folder

_BLANK_LINE = b"\r\n\r\n"
_RECORD_PREFIX = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r]*)")
_MAX_HEADER_BYTES = 2**20
_CHUNK_BYTES = 2**16
_RECORDS_PER_BATCH = 1000

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "well_formed": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
        "block": pa.binary(),
    }
)


def build_page_record(page_id: Column, url: Column, html: Column, date: str) -> Column:
    """Format a page as a WARC resource record, without the trailing blank lines.

    Nulls are written as empty values, and line breaks in the URL are percent-encoded.
    """
    body = coalesce(html, lit(""))
    uri = coalesce(url, lit(""))
    for character, escape in (("\r", "%0D"), ("\n", "%0A")):
        uri = replace(uri, lit(character), lit(escape))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat_ws(
            "", lit("<urn:page:"), page_id.cast("string"), lit(">")
        ),
        "WARC-Date": lit(date),
        "WARC-Target-URI": uri,
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(body).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), body)


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, one archive per partition.

    All other columns are used as partition columns. Spark names the files ``part-*.txt`` or
    ``part-*.txt.gz``.
    """
    partition_cols = [name for name in records.columns if name != "record"]
    writer = records.write.partitionBy(*partition_cols).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression=compression, lineSep=_BLANK_LINE.decode())


def _decompress_gzip_members(content: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks from each gzip member.

    A corrupt member yields any recoverable data, followed by a hash of its compressed bytes.
    """
    pos = 0
    while pos < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        start = pos
        try:
            while not decompressor.eof and pos < len(content):
                chunk = content[pos : pos + _CHUNK_BYTES // 8]
                yield decompressor.decompress(chunk)
                pos += len(chunk) - len(decompressor.unused_data)
        except zlib.error:
            pass
        if not decompressor.eof:
            next_start = content.find(_GZIP_MAGIC, start + 1)
            pos = next_start if next_start >= 0 else len(content)
            yield hashlib.sha256(content[start:pos]).digest()


class _BufferedStream:
    """A lookahead reader over byte chunks that buffers only unconsumed data."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._buffer = chunks, bytearray()

    def _read_more(self) -> bool:
        chunk = next(self._chunks, None)
        self._buffer += chunk or b""
        return chunk is not None

    def peek(self, start: int, end: int) -> bytes:
        while len(self._buffer) < end and self._read_more():
            pass
        return bytes(self._buffer[start:end])

    def find(self, needle: bytes, start: int, limit: float = float("inf")) -> int:
        """Return the offset of the next match, or where the search stopped if there is none."""
        while (pos := self._buffer.find(needle, start)) < 0:
            start = max(start, len(self._buffer) - len(needle))
            if start > limit or not self._read_more():
                return len(self._buffer)
        return pos

    def take(self, size: int) -> bytes:
        data = self.peek(0, size)
        del self._buffer[:size]
        return data


def _read_next_record(
    stream: _BufferedStream,
) -> tuple[bytes, dict[bytes, bytes], bytes | None]:
    """Read the next record's raw bytes, header fields and content block (None if malformed)."""
    fields = {}
    if stream.peek(0, len(_RECORD_PREFIX)) == _RECORD_PREFIX:
        header = stream.peek(0, stream.find(_BLANK_LINE, 0, _MAX_HEADER_BYTES))
        fields = {
            name.lower(): value
            for name, value in reversed(_HEADER_FIELD_PATTERN.findall(header))
        }
        if re.fullmatch(rb"\d{1,18}\s*", fields.get(b"content-length", b"")):
            start = len(header) + len(_BLANK_LINE)
            end = start + int(fields[b"content-length"])
            if stream.peek(end, end + len(_BLANK_LINE)) == _BLANK_LINE:
                record = stream.take(end + len(_BLANK_LINE))
                return record, fields, record[start:end]
    return stream.take(stream.find(_RECORD_PREFIX, 1)), fields, None


def split_records(archive: str, content: bytes) -> Iterator[dict]:
    """Yield the ``read_records`` rows for one file. Every byte belongs to a record."""
    if archive.endswith(".gz") or content.startswith(_GZIP_MAGIC):
        chunks = _decompress_gzip_members(content)
    else:
        chunks = (
            content[pos : pos + _CHUNK_BYTES]
            for pos in range(0, len(content), _CHUNK_BYTES)
        )
    stream, offset = _BufferedStream(chunks), 0
    while stream.peek(0, 1):
        record, fields, block = _read_next_record(stream)
        yield {
            "archive": archive,
            "offset": offset,
            "length": len(record),
            "well_formed": block is not None,
            "record_id": fields.get(b"warc-record-id", b"").decode(errors="replace"),
            "url": fields.get(b"warc-target-uri", b"").decode(errors="replace"),
            "digest": hashlib.sha256(record).hexdigest(),
            "block": block,
        }
        offset += len(record)


def read_records(
    spark: SparkSession, path: str, with_blocks: bool = False
) -> DataFrame:
    """Recursively read all WARC records under ``path``; ``archive`` is the file's relative path.

    Rows contain ``offset``, ``length``, ``well_formed``, ``record_id`` and ``url`` (empty if absent),
    the SHA-256 ``digest`` of the whole record, and ``block`` if ``with_blocks`` is set. Each raw
    file is loaded into task memory, so files must be under 2 GB. Empty files produce no records.
    """
    schema = (
        _RECORD_SCHEMA
        if with_blocks
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("block"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(
                batch["archive"], batch["content"], strict=True
            ):
                records = split_records(archive.as_py(), content.as_py())
                while rows := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    root = Folder(spark, path).qualified_path()
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    archive = substr("path", lit(len(root.rstrip("/")) + 2)).alias("archive")
    return files.select(archive, "content").mapInArrow(
        parse_archives, from_arrow_schema(schema)
    )
