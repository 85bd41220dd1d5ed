"""Reading and writing files of other formats than Spark's own, from inside its tasks.

A task writes each file under a name of its own and returns a row about it. Those rows are
written as a table, so only files of tasks that succeeded are ever looked at: a file that a
lost executor left unfinished is in no table.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """The path of a new file in a shared folder, and the file, open for writing."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, local = _locate(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None)


def open_at(path: str) -> NativeFile:
    """A file open for reading at any position."""
    system, local = _locate(path)
    return system.open_input_file(local)
