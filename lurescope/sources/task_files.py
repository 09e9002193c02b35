"""Executor-side file I/O, for files that Spark's readers and writers skip or cannot split.

Arrow supports local and mounted folders, HDFS, S3, Google Cloud Storage and Azure. Paths must be
fully qualified, as returned by `store.qualify_path`.
"""

from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_files(folder: str) -> list[FileInfo]:
    fs, fs_path = _resolve_filesystem(folder)
    return [info for info in fs.get_file_info(FileSelector(fs_path)) if info.is_file]


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def create_folder(folder: str) -> None:
    fs, fs_path = _resolve_filesystem(folder)
    fs.create_dir(fs_path)


def create_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)
