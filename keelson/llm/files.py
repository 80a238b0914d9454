"""Binary files that tasks write to and read from shared storage.

Each attempt of a task writes a file of its own and returns its path, so a
repeated or speculative attempt never touches another's output. Only the paths
that Spark got back from finished tasks are ever read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder``, a path or URI that all executors reach."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)


def stream(path: str) -> pa.NativeFile:
    """The file as a stream that is read from start to end."""
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_stream(local, buffer_size=1 << 20)


def seekable(path: str) -> pa.NativeFile:
    """The file for reads at any place."""
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_file(local)
