"""Profile the paths and types in arbitrarily nested JSON values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    flatten,
    lit,
    map_entries,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tillhouse.functions.binding import let, with_struct_fields
from tillhouse.functions.json_values import (
    get_array_elements,
    json_type,
    get_object_members,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.scratch import saved

# Typical records are fully traversed in the first pass. Each later pass processes only the more
# deeply nested records and multiplies the traversal depth by this factor.
LEVELS_PER_PASS = 8

NODES_SCHEMA = "array<struct<path: string, json_type: string, value: variant>>"


def profile_json_paths(df: DataFrame, json_col: str, by: Sequence[str]) -> DataFrame:
    """Count value `occurrences` and containing `records` per group, `path` and `json_type`.

    `json_col` names a column of JSON objects. A path joins member names with `.` and uses `[]`
    for an array element. Records are traversed within their row and aggregated before the shuffle.
    """
    root = struct(lit(None), lit("object"), json_col)
    pending = df.select(
        *by,
        array().cast("array<string>").alias("seen"),
        array(root).cast(NODES_SCHEMA).alias("open")
    )
    finished, levels = [], LEVELS_PER_PASS
    while True:
        traversed = saved(_expand_levels(pending, by, levels))
        finished.append(traversed.filter(size("open") == 0))
        pending = traversed.filter(size("open") > 0)
        levels = levels * LEVELS_PER_PASS
        if pending.isEmpty():
            return _count_paths(union_by_name(finished), by)


def _expand_levels(df: DataFrame, by: Sequence[str], levels: int) -> DataFrame:
    """Expand the `open` containers breadth-first, recording each value in `seen` as "type path"."""

    def expand_level(state: Column, _: Column) -> Column:
        def build_next_state(nodes: Column) -> Column:
            typed_paths = transform(
                nodes, lambda node: concat_ws(" ", node.json_type, node.path)
            )
            containers = F.filter(
                nodes, lambda node: node.json_type.isin("object", "array")
            )
            return struct(
                concat(state.seen, typed_paths).alias("seen"), containers.alias("open")
            )

        children = flatten(transform(state.open, _get_child_nodes))
        return when(size(state.open) > 0, let(children, build_next_state)).otherwise(
            state
        )

    state_df = df.select(*by, struct("seen", "open").alias("state"))
    final_state = aggregate(sequence(lit(1), lit(levels)), "state", expand_level)
    return with_struct_fields(state_df, final_state).drop("state")


def _get_child_nodes(parent: Column) -> Column:
    def make_node(path: Column, value: Column) -> Column:
        value_type = json_type(value)
        return struct(
            path.alias("path"), value_type.alias("json_type"), value.alias("value")
        )

    object_children = transform(
        map_entries(get_object_members(parent.value)),
        lambda member: make_node(concat_ws(".", parent.path, member.key), member.value),
    )
    array_children = transform(
        get_array_elements(parent.value),
        lambda element: make_node(concat(parent.path, lit("[]")), element),
    )
    return when(parent.json_type == "object", object_children).otherwise(array_children)


def _count_paths(traversed: DataFrame, by: Sequence[str]) -> DataFrame:
    paths_by_metric = create_map(
        lit("occurrences"), "seen", lit("records"), array_distinct("seen")
    )
    exploded = traversed.select(*by, explode(paths_by_metric).alias("tally", "notes"))
    counts = (
        exploded.select(*by, "tally", explode("notes").alias("note"))
        .groupBy(*by, "note")
        .agg(
            *(
                count_if(col("tally") == metric).alias(metric)
                for metric in ("occurrences", "records")
            )
        )
    )
    type_and_path = split("note", " ", 2)
    return counts.select(
        *by,
        type_and_path[1].alias("path"),
        type_and_path[0].alias("json_type"),
        "occurrences",
        "records"
    )
