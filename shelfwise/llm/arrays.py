"""Sorted arrays as files of a shared folder, which tasks write and map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from shelfwise.session import run_folder


def array_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint folder, as a URI."""
    folder = run_folder(spark, purpose)
    return folder if ":" in folder else f"file://{folder}"


def write_array(folder: str, name: str, array: np.ndarray) -> str:
    """A new file for each attempt of a task, so that repeated tasks never meet."""
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    file = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(f"{path}/{file}") as out:
        out.write(np.ascontiguousarray(array).tobytes())
    return file


def keep_array(folder: str, name: str, array: np.ndarray) -> None:
    """A file of this very name, which every attempt of the task would fill alike."""
    store, path = pa.fs.FileSystem.from_uri(f"{folder}/{name}")
    if store.get_file_info(path).type == pa.fs.FileType.NotFound:
        store.move(f"{path.rpartition('/')[0]}/{write_array(folder, name, array)}", path)


def _map(path: str, dtype: str) -> np.ndarray:
    """The file's content, which keeps no file open. An empty file cannot be mapped and is an empty array."""
    if not os.path.getsize(path):
        return np.empty(0, dtype)
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


@cache
def mapped(folder: str, file: str, dtype: str) -> np.ndarray:
    """The file mapped into memory; one in a remote store is copied here first."""
    store, path = pa.fs.FileSystem.from_uri(folder)
    if isinstance(store, pa.fs.LocalFileSystem):
        return _map(f"{path}/{file}", dtype)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{path}/{file}") as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return _map(copy.name, dtype)


def joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), dtype) for x in column])
