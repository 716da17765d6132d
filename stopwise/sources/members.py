"""Task-side delivery reader: opens the table files, then parses and validates their records in a single pass.

Spark's CSV reader cannot open a ZIP, split a file with quoted line breaks, or report why a file is
invalid. Files are streamed, so task memory does not grow with file size.
"""

import csv
import io
import lzma
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.schema import TABLES
from stopwise.sources import files

# Reasons for rejecting a delivery, in priority order. If several apply, the first is reported.
ERROR_STATUSES = ("bad_zip", "bad_encoding", "missing_column", "bad_record")

# Exceptions the standard library raises for a truncated, corrupt, encrypted or unsupported ZIP.
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
    OSError,
)
_MAX_FIELD_SIZE = 2**31 - 1
_CHUNK_BYTES = 1 << 20
_RECORDS_PER_BATCH = 10_000

# Maps each table in a delivery to a function that opens its file.
Members = dict[str, Callable[[], BinaryIO]]

# A file's header and a chunk of its records.
RecordChunk = tuple[list[str], list[list[str]]]


class StorageError(Exception):
    """A storage failure. It does not mean the delivery is invalid, so the task must fail and be retried."""


class _StoredFile(io.RawIOBase):
    """A file wrapper that raises `StorageError` on read failures, so they are not mistaken for corrupt content."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._stream.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._stream.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._stream.close()
        super().close()


def _open_stored(location: str) -> BinaryIO:
    try:
        return io.BufferedReader(_StoredFile(files.open_file(location)), _CHUNK_BYTES)
    except OSError as error:
        raise StorageError(str(error)) from error


@contextmanager
def open_members(delivery: str | bytes) -> Iterator[Members]:
    """Yield openers for the top-level table files of a delivery, given as ZIP bytes, a ZIP path or a folder path."""
    if isinstance(delivery, str) and not delivery.endswith(".zip"):
        names = {
            entry.base_name for entry in files.list_folder(delivery) if entry.is_file
        }
        yield {
            table: partial(_open_stored, f"{delivery}/{table}.txt")
            for table in TABLES
            if f"{table}.txt" in names
        }
        return
    source = (
        _open_stored(delivery) if isinstance(delivery, str) else io.BytesIO(delivery)
    )
    with source, zipfile.ZipFile(source) as archive:
        names = set(archive.namelist())
        yield {
            table: partial(archive.open, f"{table}.txt")
            for table in TABLES
            if f"{table}.txt" in names
        }


def _iter_csv_records(stream: BinaryIO) -> Iterator[list[str]]:
    """Iterate over the records of a CSV file. A blank line yields an empty record.

    A blank line is appended as a sentinel. It is missing from the output only if a quote is left unclosed.
    """
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return csv.reader(
        chain(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""), ["\n"])
    )


def _header(records: Iterator[list[str]]) -> list[str]:
    return [name.lower() for name in next(filter(None, records), [])]


def read_headers(folder: str) -> Iterator[tuple[str, list[str]]]:
    """Yield each table in a folder with its lowercase column names, skipping files whose start is not valid UTF-8."""
    with open_members(folder) as members:
        for table, open_member in members.items():
            with open_member() as stream, suppress(UnicodeDecodeError):
                yield table, _header(_iter_csv_records(stream))


def extract_declared_columns(
    table: str, chunks: Sequence[RecordChunk]
) -> list[pa.Array]:
    """Extract a table's declared columns using each chunk's own header. Empty and missing fields become null."""
    rows = pa.array(
        list(chain.from_iterable(records for _, records in chunks)),
        pa.list_(pa.string()),
    )
    row_offsets = rows.offsets.to_numpy()[:-1]
    chunk_sizes = [len(records) for _, records in chunks]

    def extract_column(name: str) -> pa.Array:
        field_indices = np.repeat(
            [header.index(name) if name in header else -1 for header, _ in chunks],
            chunk_sizes,
        )
        fields = rows.values.take(
            pa.array(row_offsets + field_indices, mask=field_indices < 0)
        )
        return pc.if_else(pc.equal(fields, ""), None, fields)

    return [extract_column(name) for name in TABLES[table].columns]


class DeliveryReader:
    """Reads and validates the records of a delivery in a single pass.

    With `allow_missing`, files may omit declared columns, as plain GTFS feeds do. `counted` holds
    (table, record count) pairs for files already known to be valid; those files are skipped.
    """

    def __init__(
        self,
        delivery: str | bytes,
        allow_missing: bool = False,
        counted: Iterable[tuple[str, int]] = (),
    ):
        self._allow_missing = allow_missing
        self._faults: set[str] = set()
        self._counts = dict(counted)
        self._lots = self._read(delivery)

    def columns(self) -> Iterator[tuple[str, list[pa.Array]]]:
        """Yield (table, declared columns) per chunk until the first validation error. Empty fields become null."""
        return (
            (table, extract_declared_columns(table, [chunk]))
            for table, chunk in self.lots()
        )

    def lots(self) -> Iterator[tuple[str, RecordChunk]]:
        """Yield (table, chunk of raw records) pairs until the first validation error."""
        return ((table, (header, records)) for table, header, records in self._lots)

    def verdict(self) -> tuple[str, dict[str, int] | None]:
        """Consume the remaining records and return the status and, if it is 'ok', the record count per table."""
        deque(self._lots, maxlen=0)
        return (
            (min(self._faults, key=ERROR_STATUSES.index), None)
            if self._faults
            else ("ok", self._counts)
        )

    def _read(
        self, delivery: str | bytes
    ) -> Iterator[tuple[str, list[str], list[list[str]]]]:
        try:
            with open_members(delivery) as members:
                for table, open_member in members.items():
                    if table not in self._counts:
                        with open_member() as stream:
                            yield from self._read_member(table, stream)
        except _UNPACK_ERRORS:
            self._faults.add("bad_zip")

    def _read_member(
        self, table: str, stream: BinaryIO
    ) -> Iterator[tuple[str, list[str], list[list[str]]]]:
        """Parse and validate one file. Even an invalid file is read to the end, where the ZIP checksum is verified."""
        records = _iter_csv_records(stream)
        try:
            last_record = header = _header(records)
            if not self._allow_missing and not set(TABLES[table].columns) <= set(
                header
            ):
                self._faults.add("missing_column")
            self._counts[table] = 0
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                last_record, chunk = chunk[-1], list(filter(None, chunk))
                self._counts[table] += len(chunk)
                if set(map(len, chunk)) - {len(header)}:
                    self._faults.add("bad_record")
                if chunk and not self._faults:
                    yield table, header, chunk
            if last_record:
                self._faults.add("bad_record")
        except UnicodeDecodeError:
            self._faults.add("bad_encoding")
            while stream.read(_CHUNK_BYTES):
                pass
