"""Entry points for all jobs and reports, each taking a SparkSession and a folder of input tables.

`data_dir` contains one `<table name>.parquet` per table and is never modified. Jobs that write
data use a new warehouse under `spark.checkpoint.dir` and return the result read back from it.
These functions are therefore dry runs: they show what a job would do to a warehouse export.

The `sql` folder contains equivalent DuckDB queries, which the tests use as an independent check.
"""

from datetime import UTC, datetime

from tillhouse.run import RunContext

# Dry runs default to a fixed run id and timestamp so that their results are comparable.
DEFAULT_RUN = RunContext("run-1", datetime(2025, 1, 1, tzinfo=UTC))
