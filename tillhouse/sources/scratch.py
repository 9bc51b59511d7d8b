"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and protects against executor loss. It also gives the
optimizer size statistics and enables column pruning in later steps.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import NO_SUCCESS_FILE_OPTIONS, OwnedFolder

_OWNER: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A new directory for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = OwnedFolder(spark, get_checkpoint_dir(spark), "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder.path}/{uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        path = self.new_path()
        df.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_owner() -> Iterator[None]:
    """Track directories created by `create_scoped_scratch` in this block and delete them on exit.

    Write or collect results before leaving the block. Blocks can be nested.
    """
    with ExitStack() as stack:
        token = _OWNER.set(stack)
        try:
            yield
        finally:
            _OWNER.reset(token)


def create_scoped_scratch(spark: SparkSession) -> ScratchFolder:
    """Create a scratch directory that is kept until the enclosing `scratch_owner`, if any, exits."""
    stack = _OWNER.get()
    return (
        ScratchFolder(spark)
        if stack is None
        else stack.enter_context(ScratchFolder(spark))
    )


def saved(df: DataFrame) -> DataFrame:
    """Materialize like `ScratchFolder.save`, for data that a returned DataFrame still depends on."""
    return create_scoped_scratch(df.sparkSession).save(df)
