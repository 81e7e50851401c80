"""Streaming binary file I/O between tasks and shared storage.

Each task attempt writes to unique paths and returns them as rows. Spark commits the rows of one
attempt per task as the directory's manifest. Files from failed or uncommitted speculative attempts
are not in any manifest, so readers never see them and no renames or deletes are needed.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

MANIFEST = "manifest"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 2**20


def new_task_file_path(directory: str, suffix: str) -> str:
    """Return a new path in ``directory`` that is unique across tasks and attempts."""
    return f"{directory}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def open_output(path: str) -> pa.NativeFile:
    """Open a buffered output stream to a new file."""
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
