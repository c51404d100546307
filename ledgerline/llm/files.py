"""Files in shared storage, opened from any task by URI or path."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def create(uri: str):
    """A new file for writing; its folder is made if need be."""
    system, path = _located(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_stream(uri: str):
    """An existing file for reading from its start."""
    system, path = _located(uri)
    return system.open_input_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str):
    """An existing file for reading at any place."""
    system, path = _located(uri)
    return system.open_input_file(path)


def unique_name(task: int, ending: str) -> str:
    """A file name that no other attempt of the task uses, so that a lost attempt harms nothing."""
    return f"part-{task:05d}-{uuid.uuid4().hex[:12]}{ending}"
