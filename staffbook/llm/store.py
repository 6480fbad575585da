"""Binary files of the operators in the cluster's shared folder.

Executors write and read them through Arrow's file systems, so the shared
folder may be a mounted disk, HDFS or an object store.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from staffbook.sources.workspace import run_id, shared_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the shared folder."""
    return posixpath.join(shared_dir(spark), "staffbook", "llm", f"{name}-{run_id()}")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; ``file:`` and plain paths are local mounts."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def make_folder(uri: str) -> None:
    system, path = locate(uri)
    system.create_dir(path, recursive=True)


def remove_folder(uri: str) -> None:
    """Remove a folder that this run has made with ``fresh_folder``."""
    system, path = locate(uri)
    system.delete_dir(path)


def open_output(uri: str) -> pa.NativeFile:
    system, path = locate(uri)
    return system.open_output_stream(path)


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for range reads; files on mounted disks are memory-mapped."""
    system, path = locate(uri)
    if isinstance(system, fs.LocalFileSystem) and system.get_file_info(path).size:
        return pa.memory_map(path)
    return system.open_input_file(path)
