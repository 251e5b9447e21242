"""File I/O for Python tasks, on any file system that Arrow supports."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from pyarrow import fs

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and a path within it, without percent-decoding."""
    uri = _URI.fullmatch(path)
    if uri is None or uri[1] == "file":
        return fs.LocalFileSystem(), uri[3] if uri else path
    filesystem, root = _connect(uri[1], uri[2] or "")
    return filesystem, root.rstrip("/") + uri[3]


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def get_file_info(path: str) -> fs.FileInfo:
    """Return the type, size and modification time of ``path``, which does not have to exist."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.get_file_info(fs_path)


def list_directory(directory: str) -> Iterator[fs.FileInfo]:
    """List ``directory`` non-recursively. Local and mounted paths are streamed; Arrow lists others eagerly."""
    filesystem, fs_path = resolve_path(directory)
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(fs_path) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(fs_path))


def open_reader(path: str) -> pa.NativeFile:
    """Open ``path`` for random access."""
    filesystem, fs_path = resolve_path(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def atomic_writer(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that it appears at ``path`` only once it is complete.

    Each attempt writes its own hidden temporary file, so retried and speculative tasks cannot
    interleave their output, and a failed attempt leaves any existing file intact.
    """
    filesystem, target_path = resolve_path(path)
    parent_dir = posixpath.dirname(target_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        filesystem.move(temp_path, target_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
