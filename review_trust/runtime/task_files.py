"""PyArrow file I/O for Python tasks, using Hadoop-style paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

_WRITE_BUFFER_BYTES = 1 << 20


def open_file(path: str) -> pa.NativeFile:
    """Open a seekable reader over a file's raw bytes, without extension-based decompression."""
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str, draft_folder: str) -> Iterator[pa.NativeFile]:
    """Stage a write in `draft_folder` (same file system) and move it to `path` on success."""
    fs, target_path = _resolve_file_system(path)
    staging_path = _resolve_file_system(f"{draft_folder}/{uuid.uuid4().hex}")[1]
    for file_path in (staging_path, target_path):
        fs.create_dir(file_path.rpartition("/")[0])
    with fs.open_output_stream(staging_path, None, _WRITE_BUFFER_BYTES) as stream:
        yield stream
    fs.move(staging_path, target_path)


def _resolve_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = re.sub(r"\As3[an]:", "s3:", f"file:{path}" if path.startswith("/") else path)
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))
