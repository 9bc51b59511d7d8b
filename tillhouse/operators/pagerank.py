"""Weighted PageRank on an undirected graph, with a guaranteed relative error bound."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import ScratchFolder, saved

CHECKPOINT_INTERVAL = 6
# A high-degree node's edges are split into chunks of about this size to spread them across tasks.
EDGES_PER_CHUNK = 4096


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return `neighbours`, `strength` and `score` per `node`, given edges (`a`, `b`, `weight`).

    Each edge must be listed once. Every score has a relative error of at most `tolerance`. An
    iteration is one join and one aggregation. The graph is undirected, which allows Chebyshev
    acceleration and takes about a third as many iterations as plain power iteration.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    directed_edges = edges.select(inline(both_directions), "weight").toDF(
        "node", "to", "weight"
    )
    with ScratchFolder(edges.sparkSession) as scratch:
        nodes = scratch.save(
            directed_edges.groupBy("node").agg(
                count("*").alias("neighbours"), F.sum("weight").alias("strength")
            )
        )
        adjacency = scratch.save(
            _build_adjacency_chunks(directed_edges.join(nodes, "node"))
        )
        num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
        teleport = (1 - damping) / max(num_nodes, 1)
        initial_score = teleport + damping * col("strength") / (total_strength or 1)
        state = nodes.withColumns({"score": initial_score, "before": initial_score})

        weights = _chebyshev_weights(damping)
        while True:
            for weight in islice(weights, CHECKPOINT_INTERVAL):
                state = _run_iteration(state, adjacency, teleport, damping, weight)
            state = scratch.save(state)
            if _has_converged(state, teleport, damping, tolerance):
                return saved(state.select(*nodes.columns, col("plain").alias("score")))


def _chunk_count() -> Column:
    return ceil(col("neighbours") / EDGES_PER_CHUNK)


def _build_adjacency_chunks(directed_edges: DataFrame) -> DataFrame:
    """Group each node's outgoing edges and transition probabilities into bounded-size chunks.

    The first chunk also contains a zero-weight self-loop, which carries the node's own state
    through the same join and aggregation as its neighbours' contributions.
    """
    chunk_id = pmod(xxhash64("to"), _chunk_count()).alias("bundle")
    out_edges = collect_list(
        struct("to", (col("weight") / col("strength")).alias("share"))
    )
    self_loop = struct(col("node").alias("to"), lit(0.0).alias("share"))
    with_self_loop = when(
        col("bundle") == 0, array_append("arcs", self_loop)
    ).otherwise(col("arcs"))
    return (
        directed_edges.groupBy("node", chunk_id)
        .agg(out_edges.alias("arcs"))
        .withColumn("arcs", with_self_loop)
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 1 / (1 - damping**2 / 2)
    while True:
        yield weight
        weight = 1 / (1 - damping**2 * weight / 4)


def _run_iteration(
    state: DataFrame,
    adjacency: DataFrame,
    teleport: float,
    damping: float,
    weight: float,
) -> DataFrame:
    """Compute one power iteration step as `plain`, then extrapolate the new `score` from it."""
    power_step = teleport + damping * expr("sum(score * share)")
    state_cols = [
        expr(f"max({name}) FILTER (WHERE `to` = node) AS {name}")
        for name in ("neighbours", "strength", "score", "before")
    ]
    extrapolated = weight * expr("plain - before") + col("before")
    return (
        state.withColumn("bundle", explode(sequence(lit(0), _chunk_count() - 1)))
        .join(adjacency, ["node", "bundle"])
        .select("*", inline("arcs"))
        .groupBy("to")
        .agg(power_step.alias("plain"), *state_cols)
        .withColumns({"score": extrapolated, "before": col("score")})
        .withColumnRenamed("to", "node")
    )


def _has_converged(
    state: DataFrame, teleport: float, damping: float, tolerance: float
) -> bool:
    """Return whether the residuals guarantee that every `plain` score is within `tolerance`.

    Residuals up to `e * teleport` cause relative errors up to `e`. Residuals up to
    `c * (1 - damping) * strength` cause errors up to `c * strength`. Each of the two bounds gets
    half of the tolerance.
    """
    half_tolerance = tolerance / 2
    excess_residual = F.abs(col("plain") - col("before")) - half_tolerance * teleport
    max_scaled_residual = F.max(excess_residual / col("strength"))
    threshold = half_tolerance * (1 - damping) * F.min(col("plain") / col("strength"))
    return state.agg(coalesce(max_scaled_residual <= threshold, lit(True))).first()[0]
