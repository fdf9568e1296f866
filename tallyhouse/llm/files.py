"""Direct file I/O on shared storage from within tasks, for formats Spark does not support.

Paths use the same syntax as in Spark. They may point to a mounted file system, HDFS, S3 or any
other store that Arrow can access with the credentials in the executors' environment.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    remote_match = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path)
    if not remote_match:
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    scheme, authority, uri_path = remote_match.groups()
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompression."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path, compression=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it, so a failed task leaves no partial file at ``path``."""
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as output:
        yield output
    fs.move(temp_path, fs_path)


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to an uncompressed, aligned Arrow IPC file for :func:`mmap_arrays`."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with create_file(path) as output, pa.ipc.new_file(output, batch.schema) as writer:
        writer.write(batch)


def mmap_arrays(path: str) -> dict[str, np.ndarray]:
    """Return a file's arrays as memory-mapped views, falling back to one read on remote storage."""
    fs, fs_path = _resolve_filesystem(path)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(fs_path) if is_local else fs.open_input_file(fs_path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
