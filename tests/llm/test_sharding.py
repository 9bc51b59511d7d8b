"""Tests for sharding: balanced sizes, stratification by source and deterministic assignment."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.helpers import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    preserves_extra_columns,
)
from tillhouse.llm.queries import mixture_shards
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.sources.scratch import get_checkpoint_dir

SOURCE_EXPR = "CASE WHEN id < 500 THEN 'hot' WHEN id < 900 THEN string(id % 3) WHEN id < 907 THEN '' END"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(1003).selectExpr("id AS doc_id", f"{SOURCE_EXPR} AS source")


@pytest.fixture(scope="module")
def placed(rows):
    return values(assign_shards(rows, 7))


def test_shards_are_balanced_and_stratified_by_source(placed):
    shard_sizes = Counter(shard for _, _, shard, _ in placed)
    assert sorted(shard_sizes.values()) == [143] * 5 + [144] * 2
    assert {row[2:] for row in placed} == {
        (s, slot) for s in range(7) for slot in range(shard_sizes[s])
    }

    source_shard_counts = Counter(row[1:3] for row in placed)
    for source, size in Counter(row[1] for row in placed).items():
        assert all(
            abs(source_shard_counts[source, shard] - size / 7) < 2 for shard in range(7)
        )


def test_assignment_depends_on_seed_but_not_partitioning(rows, placed, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert values(assign_shards(rows.repartition(3), 7)) == placed
    assert len(set(values(assign_shards(rows, 7, seed=1))) & set(placed)) < 50


def test_edge_case_rows_are_written_once_in_slot_order(spark, tmp_path):
    documents = make_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {"source": expr("if(doc_id > 9003, 'web', NULL)"), "shard": lit("replaced")}
    )
    write_shards(documents, str(tmp_path / "shards"), 3)

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert preserves_extra_columns(written_df)
    files = sorted(tmp_path.rglob("*.parquet"))
    slots = [pq.read_table(path)["slot"].to_pylist() for path in files]
    assert slots == [[0, 1, 2, 3], [0, 1, 2], [0, 1, 2]]


def test_documents_are_written_to_assigned_shard_and_slot(
    spark, rows, placed, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        rows.withColumn("text", expr("repeat('a', doc_id)")), str(tmp_path / "out"), 7
    )

    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(written_df, "doc_id", "source", "shard", "slot") == placed
    slots = [
        pq.read_table(path)["slot"].to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(slots) == [list(range(143))] * 5 + [list(range(144))] * 2


def test_mixture_shards_writes_all_documents_and_returns_matching_manifest(
    spark, tmp_path
):
    input_rows = (
        EDGE_CASE_ROWS
        + [(7, "copied into many shards")] * 50
        + [(None, str(n)) for n in range(50)]
    )
    documents = make_documents_df(spark, input_rows).withColumn("source", lit("web"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_files = set(checkpoint_dir.rglob("shard=*/*.parquet"))
    manifest_df = mixture_shards(spark, str(tmp_path))

    new_files = set(checkpoint_dir.rglob("shard=*/*.parquet")) - existing_files
    assert len(new_files) == 40
    written_rows = [
        (
            int(path.parent.name.removeprefix("shard=")),
            row["slot"],
            row["doc_id"],
            row["text"],
        )
        for path in new_files
        for row in pq.read_table(path).to_pylist()
    ]
    assert sort_rows(row[2:] for row in written_rows) == sort_rows(input_rows)
    encoded_rows = [(row[:3], (row[3] or "").encode()) for row in written_rows]
    assert values(
        manifest_df, "shard", "slot", "doc_id", "size", "text_crc32"
    ) == sort_rows(
        (*assignment, len(text) + 16, zlib.crc32(text))
        for assignment, text in encoded_rows
    )


def test_mixture_shards_returns_no_rows_for_empty_input(spark, tmp_path):
    documents = make_documents_df(spark, []).withColumn("source", lit("web"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert values(mixture_shards(spark, str(tmp_path))) == []


def test_small_or_empty_input_leaves_shards_empty(spark):
    documents = make_documents_df(spark, [(1, "a"), (1, "a")]).withColumn(
        "source", lit("web")
    )
    assigned_df = assign_shards(documents.withColumn("slot", lit("replaced")), 40)
    assert values(assigned_df, "shard", "slot") == [
        (0, 0),
        (20, 0),
    ] and preserves_extra_columns(assigned_df)
    assert values(assign_shards(documents.limit(0), 40)) == []
