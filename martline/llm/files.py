"""Files that tasks write below a shared folder and commit by renaming.

A task writes under a name of its own attempt and renames the finished file. Only files named
in a manifest, which Spark commits after all tasks have ended, belong to the result; what a
lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by a URI or an absolute path."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed(folder: str, name: str) -> Iterator[fs.FileSystem]:
    """An output stream that becomes ``folder/name`` only when the block ends without an error."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    attempt = f"{path}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(attempt, compression=None) as out:
        yield out
    store.move(attempt, f"{path}/{name}")


def open_file(folder: str, name: str):
    store, path = open_folder(folder)
    return store.open_input_stream(f"{path}/{name}", compression=None)
