"""Files that tasks write and read in a shared folder: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub(r"^file:/(?=[^/])", "file:///", uri)
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name once it is complete.

    A repeated or speculative task writes the same content again and replaces the file whole.
    """
    store, path = _at(uri)
    part = f"{path}.{uuid.uuid4().hex}.part"
    store.create_dir(posixpath.dirname(path), recursive=True)
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, path)


def open_file(uri: str) -> pa.NativeFile:
    """A file for reading at any position."""
    store, path = _at(uri)
    return store.open_input_file(path)
