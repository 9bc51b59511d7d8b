"""Shared support for streaming jobs: checkpoints, triggers and idempotent writes.

Spark replays the last micro-batch after a crash. Every job merges by key or recomputes the data
that a batch affects, so replayed batches and duplicate deliveries have no further effect.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feed.payloads import (
    ATTEMPT_ORDER,
    classify_responses,
    filter_by_entity,
    filter_usable,
)
from tillhouse.feed.records import extract_loadable_elements
from tillhouse.run import RunContext
from tillhouse.session import configured
from tillhouse.sources.scratch import saved, scratch_owner
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

# Type of the sort key that gives a record's position in fetch order.
DELIVERY_TYPE = "struct<fetched_at: timestamp, payload_id: bigint, record_no: int>"

# A stream vacuums its own superseded files, but retains this many writes per table for readers.
RETAINED_WRITES = 30

# A stream copies the session config on startup, so it must not see another stream's overrides.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch to the warehouse."""

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[DataFrame, RunContext], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, trigger_interval: str | None = None, at: datetime | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        Without a `trigger_interval` such as `1 minute`, it processes the available input and stops.
        Each micro-batch is a run named after the job and batch id. `at` fixes the run timestamp.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Materialize the batch so it is computed once and joins are planned on its actual size.
            with scratch_owner():
                self.apply(
                    saved(batch),
                    RunContext(f"{self.name}-{batch_id:09}", at or datetime.now(UTC)),
                )
            self.warehouse.release(keep=RETAINED_WRITES)

        trigger_options = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _START_LOCK, configured(self.rows.sparkSession, self.settings):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    f"{self.warehouse.root}/checkpoints/{self.name}",
                )
                .foreachBatch(process_batch)
                .trigger(**trigger_options)
                .start()
            )

    def catch_up(self, at: datetime | None = None) -> None:
        """Process all available input, then stop."""
        self.start(at=at).awaitTermination()


def add_new_rows(warehouse: Warehouse, table: Table, batch: DataFrame) -> set[str]:
    """Insert the rows whose key is not in the table yet. Rows sharing a key must be identical."""
    conformed_df = table.conform(batch)
    return warehouse.merge(
        table,
        conformed_df,
        lambda existing_df: existing_df.unionByName(conformed_df).dropDuplicates(
            table.key
        ),
    )


def parse_loadable_records(
    payloads: DataFrame, entity: str, *columns: str
) -> DataFrame:
    """Parse `columns` from the loadable records of all usable responses, including older attempts.

    Each row also includes its `run_id` and the fetch order columns.
    """
    responses = filter_usable(
        classify_responses(filter_by_entity(payloads, entity), for_typing=True)
    )
    return responses.select(
        "run_id", *ATTEMPT_ORDER, inline(extract_loadable_elements(entity, *columns))
    )
