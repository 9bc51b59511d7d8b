"""Record count reconciliation from source to silver, to detect silent data loss."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    size,
    struct,
)

from tillhouse.feed.payloads import (
    FEED_ORDER,
    PAGE_KEY,
    ATTEMPT_ORDER,
    classify_responses,
    filter_by_entity,
    filter_usable,
)
from tillhouse.feed.records import validate_elements
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.rows import last_per_key, union_by_name
from tillhouse.sources.scratch import saved
from tillhouse.tables import BRONZE_BY_ENTITY, ENTITIES

# The load stages at which elements are counted, and the drop reason between each consecutive pair.
FUNNEL_STAGES = (
    "delivered",
    "landed",
    "with_id",
    "last_in_run",
    "last_in_feed",
    "loaded",
)
DROP_REASONS = (
    "replaced_try",
    "without_id",
    "repeated_in_run",
    "superseded",
    "unloadable",
)


def reconcile_record_counts(payloads: DataFrame) -> DataFrame:
    """Break down the elements `delivered` in usable responses by outcome, per entity and run.

    The whole feed is treated as one batch. An element is dropped if a retry replaced its page, it
    has no id, a later record in the same run or in a later run supersedes it, or it cannot be
    loaded into silver. The rest are `loaded`, so these six counts add up to `delivered`.
    """
    attempts = saved(
        union_by_name(
            filter_usable(
                classify_responses(filter_by_entity(payloads, entity), for_typing=True)
            ).select(
                *PAGE_KEY,
                *ATTEMPT_ORDER,
                validate_elements(entity, table.key[0]).alias("elements")
            )
            for entity, table in BRONZE_BY_ENTITY.items()
        ).distinct()
    )
    elements = last_per_key(attempts, PAGE_KEY, ATTEMPT_ORDER).select(
        *PAGE_KEY, posexplode("elements").alias("record_no", "element")
    )
    counts_by_id = saved(
        elements.groupBy("entity", "run_id", "element.record_id").agg(
            count("*").alias("landed"),
            count("element.record_id").alias("with_id"),
            max_by("element.loadable", struct(*FEED_ORDER)).cast("int").alias("loaded"),
        )
    )
    latest_by_id = last_per_key(
        counts_by_id.filter("with_id > 0"), ["entity", "record_id"], ["run_id"]
    )

    def select_counts(df: DataFrame, *counts: Column | str) -> DataFrame:
        return df.select("entity", "run_id", *counts)

    runs = payloads.select("run_id").distinct()
    stage_counts = [
        runs.withColumn("entity", explode(lit(list(ENTITIES)))),
        select_counts(attempts, size("elements").alias("delivered")),
        select_counts(
            counts_by_id, "landed", "with_id", expr("int(with_id > 0) AS last_in_run")
        ),
        select_counts(latest_by_id, lit(1).alias("last_in_feed"), "loaded"),
    ]
    drop_counts = [
        (col(a) - col(b)).alias(reason)
        for reason, (a, b) in zip(DROP_REASONS, pairwise(FUNNEL_STAGES))
    ]
    return (
        union_by_name(stage_counts)
        .groupBy("entity", "run_id")
        .agg(*(sum_or_zero(stage, "bigint").alias(stage) for stage in FUNNEL_STAGES))
        .select("entity", "run_id", "delivered", *drop_counts, "loaded")
    )
