"""Python worker utilities: ship code and files to executors and limit Arrow batch sizes."""

import io
import zipfile
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.session import configure_session
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import get_checkpoint_dir

# Target number of text bytes or list elements processed at once. A larger row is never split.
SLICE_SIZE = 2**21

# Maximum bytes per Arrow batch sent to Python. Both the JVM and the worker hold a batch and its
# result off-heap, where Spark can neither track nor spill them.
BATCH_BYTES = 2 * SLICE_SIZE

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Configure a session and cap the byte size of the Arrow batches it sends to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return configure_session(spark)


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a uniquely named file under the checkpoint directory and return its absolute path.

    Executors that start later fetch every file added to Spark, so no job may delete it.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = Files(spark, checkpoint_dir)
    path = fs.absolute(f"{checkpoint_dir}/files/{uuid4().hex}{suffix}")
    fs.create(path, content)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, even if it is installed only on the driver."""
    context = spark.sparkContext
    with _SHIP_LOCK:
        if context in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        context.addPyFile(write_shared_file(spark, ".zip", buffer.getvalue()))
        _SHIPPED_CONTEXTS.add(context)


def slice_by_size(column: pa.Array, slice_size: int = SLICE_SIZE) -> list[slice]:
    """Return contiguous slices of a text or list column, of about `slice_size` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(column).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // slice_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(column)])
    ]


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of about `slice_size`.

    Slice size is measured on the first argument. Arrow's memory pool retains freed memory and
    workers are reused across jobs, so unused memory is released after each batch. Otherwise it
    would add to the footprint of every later step.
    """
    ship_package(spark)

    def by_slice(*columns: pa.Array) -> pa.Array:
        sliced_args = (
            [column[part] for column in columns]
            for part in slice_by_size(columns[0], slice_size)
        )
        result = pa.concat_arrays([func(*args) for args in sliced_args])
        pa.default_memory_pool().release_unused()
        return result

    by_slice.__name__ = getattr(func, "__name__", by_slice.__name__)
    return arrow_udf(by_slice, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
