"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from closebell.sources import filesystem
from closebell.sources.scratch import new_folder

type Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it without installing it.

    Does nothing if the package was imported from a zip, since the user has then already distributed it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_path.read_bytes(),
            )
    zip_path = filesystem.qualified(spark, new_folder(spark, "code") + ".zip")
    filesystem.write_file_atomically(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_library.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices whose text ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to Arrow-style offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random access from within a task. ``uri`` must include a scheme."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_shared(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream from within a task.

    Writes to a temporary file and renames it on success, so a failed task leaves no partial file at ``uri``.
    """
    file_system, path = _resolve_filesystem(uri)
    parent_dir, filename = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
