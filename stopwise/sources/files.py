"""File-level access to Spark-accessible storage: local or mounted directories, HDFS and object stores.

Spark has no sink for raw files and cannot read ZIP members, so tasks use Arrow filesystems for both.
"""

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location (not URL-encoded) to an Arrow filesystem and path."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else os.path.abspath(location)
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}/")
    return filesystem, root.rstrip("/") + uri["path"]


def exists(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_file(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).is_file


def list_folder(location: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def list_names(location: str) -> set[str]:
    return {entry.base_name for entry in list_folder(location)}


def make_folder(location: str) -> None:
    filesystem, path = resolve(location)
    filesystem.create_dir(path)


def open_file(location: str) -> BinaryIO:
    """Open a file for random-access reading."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(location: str) -> Iterator[BinaryIO]:
    """Write a file atomically, so readers never see partial output even if the task fails or runs twice."""
    filesystem, path = resolve(location)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def publish_file(location: str, content: BinaryIO) -> None:
    with publishing(location) as stream:
        shutil.copyfileobj(content, stream)


def write_note(location: str, text: str) -> None:
    """Atomically overwrite a small text file."""
    with publishing(location) as stream:
        stream.write(text.encode())


def read_text_or_empty(location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    if not exists(location):
        return ""
    with open_file(location) as stream:
        return stream.read().decode()
