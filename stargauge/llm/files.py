"""Binary files that tasks write and read themselves, on any shared storage that Arrow can open."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def read_parquet_files(uri: str) -> Iterator[pa.Table]:
    """The content of each Parquet file in a folder, which need not exist."""
    system, path = _locate(uri)
    for entry in system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if entry.extension == "parquet":
            with system.open_input_file(entry.path) as file:
                yield pq.ParquetFile(file).read(use_threads=False)


@contextmanager
def published_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it once complete, so that a lost task leaves no half file."""
    system, path = _locate(uri)
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(draft, path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(uri.removeprefix("file:"))
    # Hadoop and Arrow name the same object store differently.
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
