"""Whole files written and read by tasks in the folder that all executors share."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write `data` under a new name in `folder`; returns its path.

    Every attempt of a task writes files of its own, and only the attempt that
    Spark commits reports its paths, so a repeated task leaves no half-written
    or doubled file among those that are read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unique = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(posixpath.join(path, unique), compression=None) as out:
        out.write(data)
    return posixpath.join(folder, unique)


def read_file(path: str) -> bytes:
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_stream(inner, compression=None) as f:
        return f.read()
