"""Tests for table storage: atomic writes, partition overwrites, and the file and JDBC backends."""

import shutil
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import make_table_df, write_table
from tests.helpers import values
from tillhouse.queries.silver import warehouse_roundtrip
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import (
    ScratchFolder,
    saved,
    scratch_owner,
    get_checkpoint_dir,
)
from tillhouse.sources.versions import ConcurrentWriteError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CORE_TABLES, SILVER_PRODUCTS, Table

NUMBERS_TABLE = Table("numbers", {"id": "int"}, key=("id",))
PARTITIONED_NUMBERS_TABLE = NUMBERS_TABLE.partitioned_by("id div 10")


def make_numbers_df(spark, *ids):
    return make_table_df(spark, NUMBERS_TABLE, [{"id": number} for number in ids])


def stored(warehouse, partitions=None):
    return [
        number
        for (number,) in values(warehouse.read(PARTITIONED_NUMBERS_TABLE, partitions))
    ]


def test_create_adds_empty_tables_with_schema_and_skips_existing_tables(
    spark, warehouse
):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    warehouse.create(NUMBERS_TABLE, *CORE_TABLES)
    assert stored(warehouse) == [1]
    for table in CORE_TABLES:
        assert warehouse.version(table) == 1
        assert warehouse.read(table).dtypes == list(table.columns.items())
        assert warehouse.read(table).isEmpty()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, 1), notes={"mark": 1})
    last_row_overflow_df = spark.range(2**31 - 30, 2**31 + 1, numPartitions=4)
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        warehouse.replace(NUMBERS_TABLE, last_row_overflow_df, notes={"mark": 2})
    assert stored(warehouse) == [1]
    assert warehouse.notes(NUMBERS_TABLE) == {"mark": 1}


def test_table_can_be_overwritten_from_itself_and_read_from_copy(
    spark, warehouse, tmp_path
):
    warehouse.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    snapshot_df = warehouse.read(NUMBERS_TABLE)
    for _ in range(4):
        warehouse.replace(
            NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).selectExpr("id + 1 AS id")
        )
    assert values(snapshot_df) == [(1,)]
    assert len(warehouse.folder(NUMBERS_TABLE.name).superseded()) == 4

    warehouse_copy = Warehouse(
        spark, shutil.copytree(warehouse.root, str(tmp_path / "copy"))
    )
    assert stored(warehouse_copy) == [5]
    assert all(
        "/copy/" in path for path in warehouse_copy.read(NUMBERS_TABLE).inputFiles()
    )


def test_partition_overwrite_leaves_other_partitions_untouched(spark, warehouse):
    warehouse.replace(PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 1, 11, 21))
    untouched_files = warehouse.read(PARTITIONED_NUMBERS_TABLE, ["0"]).inputFiles()
    warehouse.replace(
        PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 12), parts=["1", "2"]
    )

    assert stored(warehouse) == [1, 12]
    assert warehouse.parts(PARTITIONED_NUMBERS_TABLE) == {"0", "1"}
    assert (
        warehouse.read(PARTITIONED_NUMBERS_TABLE, ["0"]).inputFiles() == untouched_files
    )
    with pytest.raises(ValueError, match="outside the replaced parts"):
        warehouse.replace(
            PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 2), parts=["1"]
        )


def test_attached_files_are_partitioned_on_first_write(spark, warehouse, tmp_path):
    path = write_table(tmp_path, NUMBERS_TABLE, [{"id": 1}, {"id": 11}])
    original_bytes = Path(path).read_bytes()
    warehouse.attach(PARTITIONED_NUMBERS_TABLE, path)
    assert stored(warehouse, ["1"]) == [11]

    warehouse.replace(
        PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 12), parts=["1"]
    )
    assert stored(warehouse) == [1, 12]
    assert Path(path).read_bytes() == original_bytes


@pytest.mark.parametrize(
    ("options", "matched"),
    [
        ({}, [(11, None, 2), (21, "new", 0)]),
        ({"refresh": ["label"]}, [(11, None, 1), (21, "new", 1)]),
        ({"version": "edition"}, [(11, None, 2), (21, "old", 1)]),
    ],
)
def test_multi_partition_upsert_shuffles_once(
    spark, warehouse, monkeypatch, capsys, options, matched
):
    table = PARTITIONED_NUMBERS_TABLE.widened({"label": "string", "edition": "int"})
    existing_rows = [(number, "old", 1) for number in (11, 21, 1, 31, 31, 91)]
    new_rows = [(number, "new", 2) for number in (2, 32, 42, 52)]
    warehouse.replace(table, spark.createDataFrame(existing_rows, table.ddl))
    untouched_files = warehouse.read(table, ["9"]).inputFiles()
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    batch_df = spark.createDataFrame(
        [(11, None, 2), (21, "new", 0), *new_rows], table.ddl
    )
    warehouse.upsert(table, batch_df, **options)

    assert capsys.readouterr().out.count("Exchange") == 1
    assert values(warehouse.read(table)) == values(
        spark.createDataFrame(existing_rows[2:] + new_rows + matched, table.ddl)
    )
    assert warehouse.read(table, ["9"]).inputFiles() == untouched_files


def test_upsert_matches_rows_that_change_partition(spark, warehouse):
    table = NUMBERS_TABLE.widened({"shelf": "int"}).partitioned_by("shelf")
    warehouse.replace(table, spark.range(6).selectExpr("id", "id AS shelf"))
    warehouse.upsert(table, spark.range(6).selectExpr("id", "5 - id AS shelf"))
    assert values(warehouse.read(table)) == [
        (number, 5 - number) for number in range(6)
    ]


@pytest.mark.parametrize(
    "table", [NUMBERS_TABLE, PARTITIONED_NUMBERS_TABLE], ids=["whole", "in parts"]
)
def test_tables_use_zstd_compression(spark, warehouse, table):
    warehouse.replace(table, make_numbers_df(spark, 1).coalesce(1))
    (path,) = Path(warehouse.root).rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_concurrent_write_from_stale_version_is_rejected(warehouse):
    folder = warehouse.folder("contested")
    base_version = folder.latest()
    folder.publish(base_version, {}, writer="fast")
    with pytest.raises(ConcurrentWriteError):
        folder.publish(base_version, {}, writer="slow")
    assert folder.latest().properties == {"writer": "fast"}


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    with ScratchFolder(spark) as scratch:
        assert values(scratch.save(make_numbers_df(spark, 1))) == [(1,)]
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_owner_cleans_up_tables_saved_by_concurrent_steps_in_its_scope(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    outer_df = saved(make_numbers_df(spark, 1))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_owner():
        run_concurrently(spark, lambda: saved(outer_df), lambda: saved(outer_df))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths and values(outer_df) == [(1,)]


def test_warehouse_deletes_only_its_own_superseded_writes(spark, warehouse):
    Warehouse(spark, warehouse.root).replace(
        PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 0)
    )
    warehouse.replace(PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, 1, 11))
    for number in (2, 3, 4):
        warehouse.replace(
            PARTITIONED_NUMBERS_TABLE, make_numbers_df(spark, number), parts=["0"]
        )

    for retain_count, expected_remaining in [(1, 2), (0, 1)]:
        warehouse.release(retain_count)
        assert (
            len(warehouse.folder(NUMBERS_TABLE.name).superseded()) == expected_remaining
        )
    assert stored(warehouse) == [4, 11]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def database(spark, tmp_path):
    """Return an in-memory database using Spark's bundled Derby, which runs in the test JVM without a server or port."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(spark, "jdbc:derby:memory:tillhouse;create=true", connections=2)


@pytest.mark.parametrize("target", ["warehouse", "database"])
def test_roundtrip_is_lossless_and_idempotent(spark, tmp_path, request, target):
    timestamp = datetime(2024, 11, 3, 4, 0, 0, 123456, UTC)
    products = [
        {
            "product_id": -1,
            "title": " l'eau\t\\ ",
            "brand": "",
            "price": Decimal("-0.10"),
        },
        {
            "product_id": 2**62,
            "title": "été 🌿" * 9000,
            "brand": None,
            "transformed_at": timestamp,
        },
        *({"product_id": product_id} for product_id in range(2500)),
    ]
    write_table(tmp_path, SILVER_PRODUCTS, products)
    for _ in range(2):
        result_df = warehouse_roundtrip(
            spark, str(tmp_path), request.getfixturevalue(target)
        )
    assert values(result_df) == values(make_table_df(spark, SILVER_PRODUCTS, products))


def test_failed_write_leaves_database_table_unchanged(spark, database):
    database.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        database.replace(
            NUMBERS_TABLE, spark.range(2**31 - 30, 2**31 + 1, numPartitions=2)
        )
    assert values(database.read(NUMBERS_TABLE)) == [(1,)]
