"""Files that tasks write to and read from a folder shared by the cluster."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (local, HDFS, S3 and others, by its scheme) and the path in it."""
    return fs.FileSystem.from_uri(path)


def task_file(folder: str, stem: str) -> str:
    """A name of this task attempt's own, so that a repeated or speculative attempt never
    writes to a file that another one has finished."""
    context = TaskContext.get()
    return f"{folder}/{stem}-{context.partitionId():06d}-{context.taskAttemptId()}"


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    store, inner = located(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        yield out


@contextmanager
def mapped(path: str, dtype: str) -> Iterator[np.ndarray]:
    """The file as a memory-mapped array; files of remote stores are first copied to a
    temporary file of this task."""
    store, inner = located(path)
    if not store.get_file_info(inner).size:
        yield np.empty(0, dtype)
    elif isinstance(store, fs.LocalFileSystem):
        yield np.memmap(inner, dtype, mode="r")
    else:
        with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(inner) as source:
            while block := source.read(1 << 22):
                copy.write(block)
            copy.flush()
            yield np.memmap(copy.name, dtype, mode="r")
