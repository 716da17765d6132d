"""Helpers for writing small data folders and archives."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stopwise.schema import TABLES

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
REQUESTS_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "category": pa.string(),
        "stop_id": pa.string(),
        "as_of": UTC_TIMESTAMP,
        "row_limit": pa.int32(),
        "viewer_id": pa.int64(),
        "logged_at": UTC_TIMESTAMP,
    }
)
JOURNEY_ENDPOINT_FIELDS = dict.fromkeys(
    ["from_category", "from_stop_id", "to_category", "to_stop_id"], pa.string()
)
JOURNEY_REQUESTS_SCHEMA = pa.schema(
    {"request_id": pa.int64(), **JOURNEY_ENDPOINT_FIELDS, "depart_at": UTC_TIMESTAMP}
)
DOWNLOADS_SCHEMA = pa.schema(
    {"path": pa.string(), "landed_at": UTC_TIMESTAMP, "content": pa.binary()}
)


def raw_arrow_schema(table: str) -> pa.Schema:
    string_fields = dict.fromkeys(
        [*TABLES[table].columns, "_category", "_batch_id"], pa.string()
    )
    return pa.schema({**string_fields, "_loaded_at": UTC_TIMESTAMP})


def write_rows(path: Path, rows: Iterable[Sequence], schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def read_rows(path: Path | str) -> list[tuple]:
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def write_data_folder(
    folder: Path,
    history: Mapping[str, Iterable[Sequence]] | None = None,
    board_requests: Iterable[Sequence] = (),
    downloads: Mapping[str, bytes] | None = None,
    journey_requests: Iterable[Sequence] = (),
) -> str:
    """Write a data folder with the given raw rows, requests and downloads. Omitted inputs become empty tables."""
    for table in TABLES:
        write_rows(
            folder / f"gtfs_{table}.parquet",
            (history or {}).get(table, []),
            raw_arrow_schema(table),
        )
    write_rows(folder / "board_requests.parquet", board_requests, REQUESTS_SCHEMA)
    write_rows(
        folder / "journey_requests.parquet", journey_requests, JOURNEY_REQUESTS_SCHEMA
    )
    archive_rows = [
        (path, datetime(2024, 2, 1, tzinfo=UTC), content)
        for path, content in (downloads or {}).items()
    ]
    write_rows(folder / "feed_archives.parquet", archive_rows, DOWNLOADS_SCHEMA)
    return str(folder)


def merge_folders(folder: Path, data_dirs: Sequence[str]) -> str:
    """Merge data folders that contain different feeds, renumbering request IDs to avoid collisions."""

    def read_all(name: str) -> list[tuple[int, tuple]]:
        return [
            (i, row)
            for i, source in enumerate(data_dirs)
            for row in read_rows(f"{source}/{name}.parquet")
        ]

    def renumber_requests(name: str) -> list[tuple]:
        return [(row[0] * len(data_dirs) + i, *row[1:]) for i, row in read_all(name)]

    return write_data_folder(
        folder,
        {table: [row for _, row in read_all(f"gtfs_{table}")] for table in TABLES},
        renumber_requests("board_requests"),
        {path: content for _, (path, _, content) in read_all("feed_archives")},
        renumber_requests("journey_requests"),
    )


def csv_to_history(
    files: Mapping[str, str], feed: str, batch_id: str
) -> dict[str, list[tuple]]:
    """Parse CSV files into the raw rows a load would produce. Columns must be in schema order."""
    lineage = (feed, batch_id, datetime.strptime(batch_id, "%Y%m%dT%H%M%S%z"))
    records = {
        name.removesuffix(".txt"): csv.reader(text.splitlines()[1:])
        for name, text in files.items()
    }
    return {
        table: [(*(field or None for field in row), *lineage) for row in rows]
        for table, rows in records.items()
    }


def zip_files(
    files: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_landing_archive(
    landing_dir: Path, feed: str, day: int, files: Mapping[str, str]
) -> None:
    """Write a feed archive for the given day of January 2024 to the landing folder."""
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / f"202401{day:02}T000000Z.zip").write_bytes(zip_files(files))
