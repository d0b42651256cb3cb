"""Binary files in the shared store, opened inside tasks.

Every attempt of a task writes files under names of its own.  A job keeps the
names that finished attempts return, so what a lost executor left half written
is never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or absolute path."""
    found = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return found[0], found[1]


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of this task in the folder: its URI and an open stream."""
    uri = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def write(uri: str) -> pa.NativeFile:
    store, path = locate(uri)
    return store.open_output_stream(path, compression=None)


def read(uri: str) -> pa.NativeFile:
    store, path = locate(uri)
    return store.open_input_file(path)
