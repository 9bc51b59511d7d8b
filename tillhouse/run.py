"""Run ID and timestamp for a single job execution."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class RunContext:
    """A run ID and the fixed timestamp used as the current time. Reusing both reproduces a run."""

    run_id: str
    at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError(
                f"the time of run {self.run_id!r} needs a time zone: {self.at}"
            )

    @property
    def now(self) -> Column:
        """The run timestamp as a literal column."""
        return lit(self.at)
