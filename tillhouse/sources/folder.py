"""Batch and streaming readers for input tables stored as Parquet files or directories."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rows import repartition_small_input
from tillhouse.session import configure_session
from tillhouse.sources.scratch import create_scoped_scratch
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SilverTables, Table

# Cap the micro-batch size to limit reprocessing after a failure on a large backlog.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}


def stream_parquet(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files at `path` using the table's schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else DEFAULT_BATCH_LIMIT
    )
    reader = spark.readStream.schema(table.ddl).options(**rate_limit)
    # The file stream source rejects a literal path to a single file but accepts a matching glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


class TableFolder:
    """A read-only directory with one `<table name>.parquet` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.silver = SilverTables(self.read)

    def path(self, table: Table) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        num_files = len(self.read(table).inputFiles())
        return repartition_small_input(
            stream_parquet(self.spark, table, self.path(table)), num_files
        )

    def working_copy(self, *tables: Table) -> Warehouse:
        """Create a warehouse in the shared checkpoint directory, seeded with the given tables."""
        warehouse = Warehouse(self.spark, create_scoped_scratch(self.spark).new_path())
        for table in tables:
            warehouse.attach(table, self.path(table))
        return warehouse
