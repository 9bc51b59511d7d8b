"""Run-over-run checks on source volume, schema and completeness, upstream of silver."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from tillhouse.feed.payloads import (
    PAGE_KEY,
    ATTEMPT_ORDER,
    STATUS_OK,
    classify_responses,
    is_validated,
    elements_with_id,
    project_latest_pages,
    validate_responses,
)
from tillhouse.feed.records import PRODUCT_FIELDS
from tillhouse.feed.snapshots import build_product_snapshots
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators.json_paths import profile_json_paths
from tillhouse.quality.gate import PASSED, QualityGateError
from tillhouse.tables import ENTITIES

MAX_VOLUME_DRIFT = 0.5
MAX_NULL_RATE_INCREASE = Decimal("10.0")


class ExtractVolumeError(QualityGateError):
    """Raised when an extract is empty or its record count drifts too far from the previous run."""


def check_volume(payloads: DataFrame, max_drift: float = MAX_VOLUME_DRIFT) -> DataFrame:
    """Return the record count and a verdict (`empty`, `drift` or `passed`) per entity and run.

    This catches a source that returns HTTP 200 with an empty or partial list. It counts the
    extract rather than bronze, because bronze never shrinks.
    """
    return evaluate_volumes(compute_extract_sizes(payloads), max_drift)


def with_record_counts(payloads: DataFrame) -> DataFrame:
    """Validate responses and add a `records` column counting the elements that have an id."""
    return validate_responses(payloads, records=size(elements_with_id()))


def compute_extract_sizes(payloads: DataFrame) -> DataFrame:
    """Count the `records` with an id on the landed pages, for every entity and run.

    Accepts raw responses or the output of `with_record_counts`.
    """
    pages = project_latest_pages(
        payloads if is_validated(payloads) else with_record_counts(payloads),
        col("records"),
    )
    counts = pages.groupBy("entity", "run_id").agg(F.sum("digest").alias("records"))
    runs = payloads.select("run_id").distinct()
    expected_keys = runs.select(explode(lit(list(ENTITIES))).alias("entity"), "run_id")
    return expected_keys.join(counts, ["entity", "run_id"], "left").fillna(
        {"records": 0}
    )


def evaluate_volumes(extract_sizes: DataFrame, max_drift: float) -> DataFrame:
    """Add the previous run's count, relative drift and verdict to `compute_extract_sizes` output."""
    records = col("records")
    previous_records = col("previous_records")
    verdict = when(records == 0, "empty").when(col("drift") > max_drift, "drift")
    run_window = Window.partitionBy("entity").orderBy("run_id")
    return (
        extract_sizes.withColumn("previous_records", lag(records).over(run_window))
        .withColumn(
            "drift", try_divide(F.abs(records - previous_records), previous_records)
        )
        .withColumn("verdict", verdict.otherwise(PASSED))
    )


def require_volume(payloads: DataFrame, max_drift: float = MAX_VOLUME_DRIFT) -> None:
    """Raise `ExtractVolumeError` unless the latest run passes `check_volume` for every entity."""
    runs = payloads.select("run_id").distinct().orderBy(desc("run_id"))
    latest_run_ids = [run_id for (run_id,) in runs.take(2)]
    if not latest_run_ids:
        raise ExtractVolumeError("the feed holds no responses")
    volume_results = check_volume(
        payloads.filter(col("run_id").isin(latest_run_ids)), max_drift
    ).collect()
    require_passed_volumes(
        [row for row in volume_results if row.run_id == latest_run_ids[0]]
    )


def require_passed_volumes(volume_results: Iterable[Row]) -> None:
    """Raise `ExtractVolumeError` with the record counts if any `check_volume` row did not pass."""
    failures = [
        f"{row.entity}: {row.verdict}, {row.records} records after {row.previous_records or 0}"
        for row in sorted(volume_results)
        if row.verdict != PASSED
    ]
    if failures:
        raise ExtractVolumeError("; ".join(failures))


def find_failed_pages(payloads: DataFrame) -> DataFrame:
    """Return the pages to refetch because every attempt failed, with their last failure status."""
    pages = (
        classify_responses(payloads)
        .groupBy(*PAGE_KEY)
        .agg(
            count_distinct("payload_id").alias("tries"),
            F.max("fetched_at").alias("last_tried_at"),
            max_by("status", struct(*ATTEMPT_ORDER)).alias("last_status"),
            bool_or(col("status") == STATUS_OK).alias("landed"),
        )
    )
    return pages.filter(~col("landed")).drop("landed")


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return the JSON paths and types in each run's records, with the run where each first appeared."""
    records = project_latest_pages(payloads, elements_with_id()).withColumn(
        "record", explode("digest")
    )
    path_profile = profile_json_paths(records, "record", by=["entity", "run_id"])
    field_window = Window.partitionBy("entity", "path", "json_type")
    return path_profile.withColumn("first_run_id", F.min("run_id").over(field_window))


def detect_completeness_drift(
    payloads: DataFrame, max_increase: Decimal = MAX_NULL_RATE_INCREASE
) -> DataFrame:
    """Compare each optional product column's null rate per run with that of the previous run.

    `warning` is true when the null rate rose by more than `max_increase` percentage points. Runs
    without products are skipped.
    """
    optional_columns = [field.column for field in PRODUCT_FIELDS if not field.required]
    null_counts = [count_if(isnull(name)).alias(name) for name in optional_columns]
    null_pct = rounded_ratio(100 * col("missing"), col("products"), 1).cast(
        "decimal(4,1)"
    )
    null_pct_increase = col("missing_pct") - col("previous_pct")
    run_window = Window.partitionBy("column_name").orderBy("run_id")
    return (
        build_product_snapshots(payloads, *optional_columns)
        .groupBy("run_id")
        .agg(count("*").alias("products"), *null_counts)
        .unpivot(["run_id", "products"], optional_columns, "column_name", "missing")
        .select(
            "run_id",
            "column_name",
            "products",
            "missing",
            null_pct.alias("missing_pct"),
        )
        .withColumn("previous_pct", lag("missing_pct").over(run_window))
        .withColumn("warning", coalesce(null_pct_increase > max_increase, lit(False)))
    )
