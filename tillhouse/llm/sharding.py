"""Sharding stratified by source, using only built-in DataFrame functions.

Rows are ordered by a seeded hash and ranked within their source. The i-th of a source's n rows gets
the fractional rank (i - 1/2) / n. Sorting by that fraction interleaves the sources evenly, so any
contiguous range of rows preserves the source proportions.

Both rankings use range partitioning, so no source has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tillhouse.llm.frames import SHUFFLE_CLEANUP_CONF, broadcast_if_small
from tillhouse.operators.ordered import with_rank_and_running_total
from tillhouse.operators.rows import join_aggregate, union_by_name
from tillhouse.session import configured
from tillhouse.sources.scratch import create_scoped_scratch, saved, scratch_owner


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_col: str = "source",
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a 0-based `shard` and a `slot` (consecutive from 0 within the shard) to every row.

    Shard row counts differ by at most one. Assignments depend on the seed and the row values, not
    on the input partitioning. A null source is treated as a separate source, and rows with null or
    duplicate keys each get their own slot. With fewer rows than shards, some shards stay empty.

    All columns pass through the sorts, so drop wide columns first, as `write_shards` does.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    hashed_df = df.select(
        struct("*").alias("row"),
        struct(col(source_col).alias("name")).alias("source"),
        *_shuffle_order(key_col, seed, ["*"]),
        # Only breaks ties between identical rows, so they too can be split across partitions.
        monotonically_increasing_id().alias("copy"),
    )
    tiebreakers = ["draw", "content", "copy"]
    rank = col("rank")
    total_rows = col("grand_total")
    output_scratch = create_scoped_scratch(spark)
    with scratch_owner(), configured(spark, SHUFFLE_CLEANUP_CONF):
        ranked_df = saved(_with_global_rank(saved(hashed_df), ["source", *tiebreakers]))
        source_stats = ranked_df.groupBy("source").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
        fraction = ((rank - col("first") + 0.5) / col("size")).alias("fraction")
        fraction_df = saved(
            join_aggregate(ranked_df, source_stats, ["source"]).select(
                "row", fraction, *tiebreakers
            )
        )
        shard = _integer_divide((rank - 1) * num_shards, total_rows)
        slot = (
            rank
            - 1
            - _integer_divide(shard * total_rows + num_shards - 1, lit(num_shards))
        )
        row = col("row").withField("shard", shard.cast("int")).withField("slot", slot)
        interleaved_df = _with_global_rank(fraction_df, ["fraction", *tiebreakers])
        return output_scratch.save(
            interleaved_df.select(row.alias("row")).select("row.*")
        )


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    source_col: str = "source",
    seed: int = 0,
    key_col: str = "doc_id",
) -> None:
    """Write the documents as Parquet to a new directory, partitioned by `shard`, sorted by `slot`.

    With unique keys, the assignments match `assign_shards`. Only keys and digests are ranked; full
    documents are shuffled directly to their shard and matched to their slot there. Each shard is
    written by a single task, so choose enough shards to keep them small.
    """
    keyed_df = (
        documents.drop("shard", "slot")
        .select(
            col(key_col).alias("key"),
            col(source_col).alias("source"),
            struct("*").alias("row"),
        )
        .withColumn("digest", unhex(sha2(to_json("row"), 256)))
    )
    with scratch_owner(), configured(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
        assignments = assign_shards(
            keyed_df.drop("row"), num_shards, "source", "key", seed
        )
        combined_df = union_by_name(
            [
                _route_to_shards(keyed_df, assignments, seed),
                assignments.select("shard", "digest", "slot"),
            ]
        )
        row = first("row", ignorenulls=True).over(Window.partitionBy("shard", "digest"))
        assigned_df = (
            combined_df.repartitionById(num_shards, "shard")
            .withColumn("row", row)
            .dropna(subset="slot")
        )
        sorted_df = assigned_df.select("row.*", "shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.partitionBy("shard").parquet(path)


def _route_to_shards(
    keyed_df: DataFrame, assignments: DataFrame, seed: int
) -> DataFrame:
    """Pair each `row` and its `digest` with every `shard` it is assigned to.

    A shard covers one contiguous range of each source's sort order. Joining on the range bounds
    avoids the shuffle of full rows that a join with all the assignments would need.
    """
    position = struct(*_shuffle_order("key", seed, keyed_df.drop("row").columns))
    routing_cols = {"origin": xxhash64("source"), "position": position}
    shard_bounds = saved(
        assignments.withColumns(routing_cols)
        .groupBy("origin", "shard")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    # Deduplicate when identical rows span many shards: each copy would be sent to all of them,
    # and one per shard is enough.
    shard_spans = assignments.groupBy("digest").agg(
        (F.max("shard") - F.min("shard")).alias("borders")
    )
    if not shard_spans.filter(col("borders") > 1).isEmpty():
        keyed_df = keyed_df.dropDuplicates(["digest"])
    return (
        keyed_df.withColumns(routing_cols)
        .join(broadcast_if_small(shard_bounds), "origin")
        .filter(col("position").between(col("first"), col("last")))
        .select("shard", "digest", "row")
    )


def _shuffle_order(key_col: str, seed: int, columns: list[str]) -> list[Column]:
    """Return the sort columns `draw` (a seeded key hash) and `content` (a row hash to break ties)."""
    content_hash = xxhash64(to_json(struct(*columns)))
    return [xxhash64(lit(seed), key_col).alias("draw"), content_hash.alias("content")]


def _with_global_rank(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a 1-based global `rank` and the total row count as `grand_total`."""
    weighted_df = df.withColumn("one", lit(1))
    ranked_df = with_rank_and_running_total(
        weighted_df, [col(name) for name in order_by], "one"
    )
    return ranked_df.drop("one", "running_total")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
