"""Parse WARC files into the records consumed by :func:`~.revisits.resolve_revisits`."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from metrogauge.llm.revisits import RECORD_SCHEMA

# Maps WARC header fields to output columns.
_WARC_HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "fetched_at",
    "warc-profile": "profile",
    "warc-truncated": "truncated",
    "warc-payload-digest": "payload_digest",
}
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r?\n")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_NON_WHITESPACE = re.compile(rb"\S")
_RECORD_END = re.compile(rb"\r?\n(?:\r?\n|WARC/)|\s*\Z")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
# Upper bound on the match length of the search patterns.
_MATCH_BYTES = 16

_STEP_BYTES = 2**14
_BATCH_BYTES = 2**24
# Spark cannot hold a larger value.
_MAX_BLOCK_BYTES = 2**31 - 2**20


def _iter_decompressed_chunks(content: bytes) -> Iterator[bytes]:
    """Yield a plain or gzipped file in chunks, with a zero byte for each corrupt gzip member."""
    is_gzip = content.startswith(_GZIP_MAGIC) or not _VERSION_LINE.search(
        content, 0, _STEP_BYTES
    )
    if not (is_gzip and _GZIP_MAGIC in content):
        yield from (
            content[pos : pos + _STEP_BYTES]
            for pos in range(0, len(content), _STEP_BYTES)
        )
        return
    start = 0
    while 0 <= start < len(content):
        decompressor, pos = zlib.decompressobj(wbits=31), start
        try:
            while not decompressor.eof:
                if not (chunk := content[pos : pos + _STEP_BYTES]):
                    raise zlib.error("the member is cut short")
                yield decompressor.decompress(chunk)
                pos += len(chunk)
            start = pos - len(decompressor.unused_data)
        except zlib.error:
            yield b"\0"
            start = content.find(_GZIP_MAGIC, start + 1)


class _WarcReader:
    """Buffered WARC reader that decompresses only as much as the next record needs."""

    def __init__(self, content: bytes):
        self._pieces = _iter_decompressed_chunks(content)
        self._data = bytearray()

    def _extend(self) -> bool:
        chunk = next(self._pieces, None)
        self._data += chunk or b""
        return chunk is not None

    def skip_to(self, pattern: re.Pattern, start: int = 0) -> bool:
        """Advance to the next match at or after ``start`` and return whether one was found."""
        del self._data[:start]
        while not (match := pattern.search(self._data)):
            del self._data[:-_MATCH_BYTES]
            if not self._extend():
                return False
        del self._data[: match.start()]
        return True

    def take_record(self) -> tuple[dict[str, str], bytes]:
        """Consume the current record and return its header fields and content block.

        A malformed record raises ``ValueError`` and is left in the buffer.
        """
        while len(self._data) < _MATCH_BYTES and self._extend():
            pass
        if not _VERSION_LINE.match(self._data):
            raise ValueError("no record starts here")
        search_from = 0
        while not (blank_line := _BLANK_LINE.search(self._data, search_from)):
            search_from = len(self._data) - _MATCH_BYTES
            if not self._extend():
                raise ValueError("the record's header has no end")
        start = blank_line.end()
        fields = {
            name.lower(): value
            for name, value in _parse_headers(self._data[:start], "utf-8")
        }
        length = fields.get("content-length", "")
        if not length.isdecimal() or int(length) > _MAX_BLOCK_BYTES:
            raise ValueError(f"the record's length cannot be {length!r}")
        stop = start + int(length)
        while len(self._data) < stop + _MATCH_BYTES and self._extend():
            pass
        if len(self._data) < stop or not _RECORD_END.match(self._data, stop):
            raise ValueError("the record is not as long as it says")
        block = bytes(self._data[start:stop])
        del self._data[:stop]
        return fields, block


def _parse_headers(raw_headers: bytes, encoding: str) -> list[tuple[str, str]]:
    """Parse the (name, value) pairs after the first line, unfolding continuation lines."""
    text = raw_headers.decode(encoding, "replace").rstrip()
    lines = (
        _HEADER_CONTINUATION.sub(" ", text) if "\n " in text or "\n\t" in text else text
    ).split("\n")[1:]
    return [
        (name.strip(), value.strip())
        for name, _, value in (x.partition(":") for x in lines)
    ]


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {column: fields.get(name) for name, column in _WARC_HEADER_COLUMNS.items()}
    if not (status := _STATUS_LINE.match(block)):
        return row | {"payload": block}
    blank_line = _BLANK_LINE.search(block)
    body_start = blank_line.end() if blank_line else len(block)
    headers = _parse_headers(block[:body_start], "latin-1")
    return row | {
        "status": int(status[1]),
        "headers": headers,
        "payload": block[body_start:],
    }


def iter_records(path: str | None, content: bytes) -> Iterator[dict]:
    """Yield one row per record, resuming at the next version line after a malformed record."""
    reader = _WarcReader(content)
    while reader.skip_to(_NON_WHITESPACE):
        try:
            yield _record_to_row(*reader.take_record())
        except ValueError as error:
            yield {
                "record_type": "unreadable",
                "url": path,
                "payload": str(error).encode(),
            }
            if not reader.skip_to(_VERSION_LINE, 1):
                return


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch.

    Headers are passed as flat lists, which Arrow converts ten times faster than pairs.
    """
    headers = [row.pop("headers", None) for row in rows]
    pairs = [pair for row_headers in headers for pair in row_headers or ()]
    field_arrays = [pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)]
    header_array = pa.ListArray.from_arrays(
        list(
            accumulate((len(row_headers or ()) for row_headers in headers), initial=0)
        ),
        pa.StructArray.from_arrays(field_arrays, ["name", "value"]),
        mask=pa.array([row_headers is None for row_headers in headers], pa.bool_()),
    )
    batch = pa.RecordBatch.from_pylist(rows, schema)
    return batch.set_column(schema.get_field_index("headers"), "headers", header_array)


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse rows of ``path`` and binary ``content`` into one ``RECORD_SCHEMA`` row per record.

    Files may be plain or gzipped and are decompressed record by record. Payloads are returned as
    transferred. Each corrupt section yields one row of type ``unreadable``, with the file path as
    ``url`` and the error as ``payload``; all valid records before and after it are returned.

    Null or empty files yield no records, nor does an empty DataFrame. Duplicate files are not
    deduplicated, and other columns are ignored.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA.replace("timestamp", "string"))
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for record in iter_records(path.as_py(), content.as_py() or b""):
                rows.append(record)
                if (
                    size_bytes := size_bytes + len(record["payload"]) + 1024
                ) >= _BATCH_BYTES:
                    yield _to_record_batch(rows, arrow_schema)
                    rows, size_bytes = [], 0
        yield _to_record_batch(rows, arrow_schema)

    records = files.select("path", "content").mapInArrow(parse_batches, schema)
    return records.withColumn("fetched_at", F.try_to_timestamp("fetched_at"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` and parse them with :func:`parse_warc`.

    Each file must be at most 2 GB on disk. An empty directory yields no rows.
    """
    return parse_warc(spark.read.format("binaryFile").load(path))
