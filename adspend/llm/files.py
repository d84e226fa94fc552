"""Files that Spark tasks write to and read from the cluster's shared folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path there."""
    return fs.FileSystem.from_uri(uri)


def write_once(uri: str, name: str, write: Callable) -> str:
    """Write a file under a temporary name, then move it into place.

    A task that is run again, after its executor was lost or beside a slow
    attempt, replaces the file with the same bytes and never leaves half of one.
    """
    store, folder = open_folder(uri)
    store.create_dir(folder, recursive=True)
    part = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        write(out)
    store.move(part, f"{folder}/{name}")
    return name
