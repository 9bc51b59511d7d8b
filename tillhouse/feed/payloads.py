"""Validate API responses, deduplicate page retries and extract the records they contain."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.functions import json_values
from tillhouse.functions.binding import let, with_struct_fields
from tillhouse.functions.fields import read_field
from tillhouse.operators.rows import last_per_key, repartition_small_input

PAGE_KEY = ("entity", "run_id", "page_no")
ATTEMPT_ORDER = ("fetched_at", "payload_id")
# Batch jobs order records by position in the extracts; streaming jobs order them by fetch time.
FEED_ORDER = ("run_id", "page_no", "record_no")
FETCH_ORDER = (*ATTEMPT_ORDER, "record_no")

STATUS_OK = "ok"


def filter_by_entity(payloads: DataFrame, entity: str) -> DataFrame:
    """Return the responses for the given entity."""
    return payloads.filter(col("entity") == entity)


def classify_responses(payloads: DataFrame, for_typing: bool = False) -> DataFrame:
    """Parse each body once, adding its `status` and, if it is usable, its `array` as a variant.

    The status is the first that applies: `http_error` (no response, or 400 and above), `blank`,
    `malformed` (not exactly one JSON value), `no_array` (no array under the entity's key) or `ok`.

    `for_typing` preserves the source text of every number, which turns some numbers into strings.
    """
    return with_struct_fields(
        repartition_small_input(payloads), _classify_body(for_typing)
    )


def filter_usable(classified: DataFrame) -> DataFrame:
    """Return the classified responses with status `ok`."""
    return classified.filter(col("status") == STATUS_OK)


def element_count() -> Column:
    """Return the length of a classified response's array, or null if the response is rejected."""
    return array_size(json_values.get_array_elements(col("array")))


def build_validation_report(payloads: DataFrame) -> DataFrame:
    """Return the status and array length of each response, including superseded attempts."""
    report = classify_responses(payloads).select(
        "payload_id", "entity", "run_id", "status", element_count().alias("elements")
    )
    return report.distinct()


def validate_responses(payloads: DataFrame, **extra_columns: Column) -> DataFrame:
    """Classify responses for storage, adding `element_types` and `record_ids`.

    `extra_columns` are additional columns to derive from `array` before it is dropped.
    """
    return (
        classify_responses(payloads)
        .withColumns(_element_metadata_columns() | extra_columns)
        .drop("array")
    )


def is_validated(payloads: DataFrame) -> bool:
    """Return whether the responses come from `validate_responses` and so need no parsing."""
    return {"status", "element_types", "record_ids"} <= set(payloads.columns)


def find_duplicate_pages(payloads: DataFrame) -> DataFrame:
    """Return pages with multiple rows, counting distinct attempts in `tries`. Reads no bodies."""
    attempt_count = size(collect_set("payload_id")).alias("tries")
    pages = payloads.groupBy(*PAGE_KEY).agg(attempt_count, count("*").alias("rows"))
    return pages.filter("rows > 1").drop("rows")


def deduplicate_pages(validated: DataFrame, duplicate_pages: DataFrame) -> DataFrame:
    """Return the latest usable attempt for each page, with the attempt count in `tries`.

    If `duplicate_pages` (from `find_duplicate_pages`) is materialized and small, only the bodies
    of those pages are shuffled.
    """
    join_keys = list(PAGE_KEY)
    single_attempts = (
        filter_usable(validated)
        .join(duplicate_pages, join_keys, "anti")
        .withColumn("tries", lit(1))
    )
    latest_attempts = last_per_key(
        filter_usable(validated).join(duplicate_pages, join_keys),
        PAGE_KEY,
        ATTEMPT_ORDER,
    )
    return single_attempts.unionByName(latest_attempts)


def project_latest_pages(
    payloads: DataFrame, projection: Column, for_typing: bool = False
) -> DataFrame:
    """Project the `array` of each page's latest usable attempt into a `digest` column.

    Responses need not be staged in the landing zone. The projection runs on every attempt before
    deduplication, so bodies are never shuffled. Validated responses are not parsed again: the
    projection is evaluated against their existing columns.
    """
    classified = (
        payloads if is_validated(payloads) else classify_responses(payloads, for_typing)
    )
    attempts = filter_usable(classified).select(
        *PAGE_KEY, *ATTEMPT_ORDER, projection.alias("digest")
    )
    return last_per_key(attempts, PAGE_KEY, ATTEMPT_ORDER)


def elements_with_id() -> Column:
    """Return the objects in `array` that have a parseable id, bronze's only requirement."""
    elements = json_values.get_array_elements(col("array"))
    return F.filter(
        elements, lambda element: read_field(element, "id", "bigint").isNotNull()
    )


@cache
def _classify_body(for_typing: bool) -> Column:
    body = col("body")
    is_http_ok = coalesce(col("http_status") < 400, lit(False))

    def classify_envelope(envelope: Column) -> Column:
        reject_reason = (
            when(~is_http_ok, "http_error")
            .when(body.isNull() | ~body.rlike(r"[^ \t\r\n]"), "blank")
            .when(envelope.isNull(), "malformed")
            .otherwise("no_array")
        )
        rejected = struct(
            reject_reason.alias("status"), lit(None).cast("variant").alias("array")
        )

        def classify_member(member: Column) -> Column:
            accepted = struct(lit(STATUS_OK).alias("status"), member.alias("array"))
            return when(
                json_values.get_array_elements(member).isNull(), rejected
            ).otherwise(accepted)

        return let(
            try_element_at(json_values.get_object_members(envelope), col("entity")),
            classify_member,
        )

    text = json_values.quote_lossy_numbers(body) if for_typing else body
    origin = concat(lit("payload "), "payload_id")
    return let(when(is_http_ok, json_values.parse(text, origin)), classify_envelope)


@cache
def _element_metadata_columns() -> dict[str, Column]:
    elements = json_values.get_array_elements(col("array"))
    return {
        "element_types": transform(elements, json_values.json_type),
        "record_ids": transform(
            elements, lambda element: read_field(element, "id", "bigint")
        ),
    }
