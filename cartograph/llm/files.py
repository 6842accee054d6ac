"""Binary files on shared storage, opened inside tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs

HIDDEN = re.compile(r"(?:^|/)[_.]")


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file with a name of its own, so that a repeated task never writes over another's file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_input(path: str) -> pa.NativeFile:
    store, local = fs.FileSystem.from_uri(path)
    return store.open_input_file(local)


def sizes(folder: str, suffix: str | tuple[str, ...]) -> list[tuple[str, int]]:
    """(path, bytes) of the files of a folder with this ending, by path; names that start with _ or a dot are no data."""
    store, path = fs.FileSystem.from_uri(folder)
    scheme = folder[: folder.index(path)]
    found = store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
    data = (f for f in found if f.is_file and f.path.endswith(suffix) and not HIDDEN.search(f.path[len(path) :]))
    return sorted((scheme + f.path, f.size) for f in data)


def move(path: str, target: str) -> None:
    store, local = fs.FileSystem.from_uri(path)
    store.move(local, fs.FileSystem.from_uri(target)[1])


def remove(path: str) -> None:
    """Remove a file that this run wrote."""
    store, local = fs.FileSystem.from_uri(path)
    store.delete_file(local)
