"""Tests that evaluating rules once per row version matches checking each run's snapshot."""

import random
from functools import partial

from pyspark.sql.functions import col, lit, when

from tests.builders import NOW, make_table_df
from tests.helpers import values
from tillhouse.operators import spans
from tillhouse.quality import over_time, sql_rules
from tillhouse.quality.policy import QualityPolicy
from tillhouse.quality.rulebook import RULES
from tillhouse.quality.rules import VIOLATION_COLUMNS
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import saved
from tillhouse.tables import (
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SilverTables,
)

RUNS = [RunContext(f"day-{day}", NOW) for day in range(4)]
COLUMN_VALUE_CHOICES = {
    SILVER_PRODUCTS: {
        "price": [1, 1, -1],
        "sku": ["A", "B", None],
        "brand": ["Aube", None],
    },
    SILVER_CARTS: {
        "user_id": [7, 7, 8],
        "total": [1, 2, -1],
        "total_quantity": [1, 2, None],
    },
    SILVER_CART_ITEMS: {
        "user_id": [7, 7, 8],
        "line_total": [1, 2, None],
        "quantity": [1, 1, 0],
    },
}
# (key, index of the first run that loads it). Run 0 loads nothing; run 1 loads every cart header.
KEYS = {
    SILVER_PRODUCTS: [({"product_id": n}, 1 + n % 4) for n in range(8)],
    SILVER_CARTS: [({"cart_id": n}, 1) for n in range(12)],
    SILVER_CART_ITEMS: [
        ({"cart_id": n % 11, "product_id": n % 8}, 1 + n % 3) for n in range(20)
    ],
}


def test_violations_match_per_run_snapshots_on_random_history(spark):
    rng = random.Random(4)

    def make_versions_df(table):
        rows = [
            key
            | {"since": run_index}
            | {
                name: rng.choice(choices)
                for name, choices in COLUMN_VALUE_CHOICES[table].items()
            }
            for key, first_run_index in KEYS[table]
            for run_index in range(first_run_index, len(RUNS))
            if run_index == first_run_index or rng.random() < 0.5
        ]
        loads_df = make_table_df(spark, table.widened({"since": "int"}), rows)
        return saved(spans.versions(loads_df, table.key, len(RUNS)))

    history = SilverTables({table: make_versions_df(table) for table in KEYS}.get)
    policy = QualityPolicy(sql_rules_folder=sql_rules.SHOP_RULES_DIR)
    columns = ("run_id", "target_table", *VIOLATION_COLUMNS)

    def check_snapshot(run_index, run):
        return values(
            policy.violations(
                over_time.get_silver_snapshot(history, run_index, run), run
            ),
            *columns,
        )

    expected = run_concurrently(
        spark,
        *(partial(check_snapshot, *indexed_run) for indexed_run in enumerate(RUNS)),
    )
    actual = values(over_time.violations(history, RUNS, policy), *columns)
    assert actual == [row for rows in expected for row in rows]
    violated_rules = {row[2] for row in actual}
    assert {r.subject for r in RULES if r.name in violated_rules} == {
        rule.subject for rule in RULES
    }


def test_reloading_unchanged_row_does_not_create_new_version(spark):
    loads_df = spark.range(5).select(
        lit(1).alias("key"), col("id").cast("int").alias("since")
    )
    priced_df = loads_df.withColumn("price", when(col("since") == 2, 9))
    assert values(spans.versions(priced_df, ["key"], 6), "since", "until") == [
        (0, 2),
        (2, 3),
        (3, 6),
    ]
