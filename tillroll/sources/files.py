"""Binary files that tasks read and write, on any file system that Arrow reaches: mounted, HDFS, S3, GCS or Azure.

Paths must be `folders.qualified`, or a task would take them for its own disk.
"""

import posixpath
import re

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """The file, for reading at any offset."""
    file_system, name = _resolve_filesystem(path)
    return file_system.open_input_file(name)


def create_file(path: str) -> pa.NativeFile:
    """A new file that takes bytes as they are, whatever its extension."""
    file_system, name = _resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(name))
    return file_system.open_output_stream(name, compression=None, buffer_size=2**20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
