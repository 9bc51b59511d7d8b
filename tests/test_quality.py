"""Tests for rule boundary conditions, the quality gate, the audit log and custom SQL rules."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import NOW, RUN, make_df, make_table_df, make_silver
from tests.helpers import values
from tillhouse.quality import audit, gate, profile, sql_rules
from tillhouse.quality.rulebook import CART_RULES, ITEM_RULES, PRODUCT_RULES, RULES
from tillhouse.quality.rules import check_rules
from tillhouse.tables import QUALITY_CHECK_LOG, QUALITY_REJECTS


def found(spark, rules, **tables):
    violations_df = check_rules(rules, make_silver(spark, **tables), RUN)
    return values(violations_df, "rule_name", "entity_key", "details")


def test_rule_definitions_match_quality_rules_table(duck):
    active_rules = duck.sql(
        "SELECT rule_name, target_table, severity FROM quality_rules"
    ).fetchall()
    assert sorted((r.name, r.subject.table.name, r.severity) for r in RULES) == sorted(
        active_rules
    )


def test_empty_tables_produce_only_blocking_violations(spark):
    assert found(spark, RULES) == [
        ("carts_not_empty", None, "silver_carts ne contient aucune ligne"),
        ("products_not_empty", None, "silver_products ne contient aucune ligne"),
    ]


def test_products_with_boundary_values_pass(spark):
    products = [
        {"title": "\t", "brand": None},
        {"price": 0, "discount_percentage": 100, "rating": 5, "brand": None},
        {
            "discount_percentage": 0,
            "rating": 0,
            "minimum_order_quantity": 1,
            "brand": None,
        },
        {"stock": 0, "availability_status": None, "brand": ""},
        {"stock": 0, "availability_status": "Out of Stock"},
        {"source_created_at": NOW, "source_updated_at": NOW},
        *({"sku": sku} for sku in (" ", " ", "A", "A ")),
    ]
    products_with_ids = [
        {"product_id": product_id} | row for product_id, row in enumerate(products)
    ]
    assert found(spark, PRODUCT_RULES, products=products_with_ids) == []


def test_product_violation_details_format_values_unambiguously(spark):
    dst_transition = datetime(2024, 11, 3, 4, 45, 0, 500000, UTC)
    products = [
        {"product_id": 1, "title": " ", "category": "l'eau", "sku": "S", "brand": None},
        {"product_id": 2, "title": "a\\b", "category": "", "sku": "S", "brand": None},
        {"product_id": 3, "price": -1, "sku": "S"},
        {"product_id": 4, "stock": 0, "availability_status": "out of stock"},
        {"product_id": 5, "source_updated_at": NOW + timedelta(microseconds=1)},
        {
            "product_id": 6,
            "source_created_at": NOW,
            "source_updated_at": dst_transition,
        },
    ]
    assert found(spark, PRODUCT_RULES, products=products) == [
        ("products_brand_completeness", None, "taux de brand nuls = 33.3 pourcent"),
        (
            "products_domain_valid",
            "3",
            "price=-1.00, discount=, rating=, stock=, min_order=",
        ),
        ("products_mandatory_not_blank", "1", "title=' ', category='l''eau'"),
        ("products_mandatory_not_blank", "2", "title=E'a\\\\b', category=''"),
        ("products_sku_unique", "S", "3 produits partagent ce sku"),
        (
            "products_stock_status_coherent",
            "4",
            "availability_status='out of stock' mais stock=0",
        ),
        (
            "products_updated_after_created",
            "6",
            "created=2025-01-01 00:00:00+00, updated=2024-11-03 04:45:00.5+00",
        ),
        (
            "products_updated_not_future",
            "5",
            "source_updated_at=2025-01-01 00:00:00.000001+00",
        ),
    ]


def test_nulls_pass_rules_without_masking_other_violations(spark):
    carts = [
        {"cart_id": 1},
        {"cart_id": 2, "discounted_total": -5, "total_quantity": 0},
    ]
    assert found(spark, CART_RULES, carts=carts) == [
        ("carts_amounts_non_negative", "2", "total=, discounted_total=-5.00"),
        ("carts_counters_positive", "2", "total_products=, total_quantity=0"),
    ]


def test_item_rules_apply_one_cent_tolerance(spark):
    carts = [
        {"cart_id": 1, "total": "1.02"},
        {"cart_id": 2, "total": "1.00", "total_quantity": 2, "user_id": 8},
        {"cart_id": 3, "total": 50, "total_quantity": 5},
    ]
    items = [
        {"cart_id": 1, "product_id": 1, "line_total": "1.01"},
        {"cart_id": 2, "product_id": 1, "line_total": "1.02"},
        {"cart_id": 4, "product_id": 9},
    ]
    assert found(
        spark, ITEM_RULES, products=[{"product_id": 1}], carts=carts, items=items
    ) == [
        ("items_cart_fk", "4/9", "cart_id=4 absent de silver_carts"),
        ("items_line_total_consistent", "2/1", "line_total=1.02, attendu=1.00"),
        ("items_product_fk", "4/9", "product_id=9 absent de silver_products"),
        (
            "items_quantity_matches_cart",
            "2",
            "total_quantity en-tete=2, somme des lignes=1",
        ),
        (
            "items_reconciliation",
            "2",
            "total en-tete=1.00, somme des lignes=1.02, ecart=-0.02",
        ),
        ("items_user_matches_cart", "2/1", "user_id ligne=7, user_id en-tete=8"),
    ]


def test_gate_fails_on_blocking_violation_or_reject_rate_strictly_above_threshold(
    spark,
):
    violations = [
        *[("at_limit", "r", "reject")] * 5,
        ("at_limit", "w", "warning"),
        ("at_limit", "i", "info"),
        *[("above", "r", "reject")] * 5001,
        *[("empty", name, "blocking") for name in "bab"],
    ]
    violations_df = make_df(
        spark, violations, target_table="string", rule_name="string", severity="string"
    )
    row_counts = {"at_limit": 100, "above": 100_000, "empty": 0}
    gate_results = sorted(
        gate.verdicts(
            violations_df, {k: spark.range(n) for k, n in row_counts.items()}
        ).collect()
    )

    assert [tuple(result) for result in gate_results] == [
        ("above", 100_000, 0, "", 5001, 0, Decimal("0.05"), "over_threshold"),
        ("at_limit", 100, 0, "", 5, 1, Decimal("0.05"), "passed"),
        ("empty", 0, 3, "a, b", 0, 0, 0, "blocked"),
    ]
    gate.require_passed(gate_results[1:2])
    with pytest.raises(
        gate.QualityGateError,
        match="above: reject rate 5.00%.*empty: 3 blocking .* a, b",
    ):
        gate.require_passed(gate_results)


def make_log_entry(**overrides):
    defaults = {"run_id": "run-1", "target_table": "silver_carts", "rule_name": "r"}
    return defaults | {"severity": "reject"} | overrides


def test_rerun_overwrites_its_own_log_entries_even_with_no_violations(spark, warehouse):
    existing_entries = [
        make_log_entry(id=5, run_id="run-0"),
        make_log_entry(id=9, target_table="other"),
        make_log_entry(id=7),
    ]
    warehouse.replace(
        QUALITY_CHECK_LOG, make_table_df(spark, QUALITY_CHECK_LOG, existing_entries)
    )
    new_entries = [make_log_entry(entity_key=str(key)) for key in range(20)] + [
        make_log_entry(severity="warning")
    ]
    violations_df = (
        make_table_df(spark, QUALITY_CHECK_LOG, new_entries).drop("id").repartition(3)
    )

    audit.record(warehouse, violations_df, ["run-1"])
    ids = [entry_id for (entry_id,) in values(warehouse.read(QUALITY_CHECK_LOG), "id")]
    assert ids[:2] == [5, 9] and len(set(ids)) == len(ids) == 23
    assert len(set(values(warehouse.read(QUALITY_REJECTS), "id"))) == 20

    audit.record(warehouse, violations_df.limit(0), ["run-1"])
    assert values(warehouse.read(QUALITY_CHECK_LOG), "id") == [(5,), (9,)]
    assert warehouse.read(QUALITY_REJECTS).isEmpty()


def test_log_compaction_keeps_first_entry_unchanged_and_is_idempotent(spark, warehouse):
    entries = [make_log_entry(id=2), make_log_entry(id=8, checked_at=NOW)]
    entries += [make_log_entry(id=9, details=""), make_log_entry(id=3, run_id="run-2")]
    warehouse.replace(
        QUALITY_CHECK_LOG, make_table_df(spark, QUALITY_CHECK_LOG, entries)
    )
    for _ in range(2):
        audit.compact_log(warehouse)
        compacted = values(
            warehouse.read(QUALITY_CHECK_LOG), "id", "checked_at", "copies"
        )
        assert compacted == [(2, None, 2), (3, None, 1), (9, None, 1)]


def write_sql_rule(rules_dir, query, target_table="silver_products"):
    (rules_dir / target_table).mkdir()
    (rules_dir / target_table / "rule.sql").write_text(query)
    return str(rules_dir)


def test_sql_rule_columns_are_read_by_position_and_no_temp_view_leaks(spark, tmp_path):
    query = """
        WITH coded AS (SELECT * FROM silver_products WHERE sku NOT RLIKE '^[A-Z]{3}$')
        SELECT 'sku_format' AS x, 'warning' AS x, product_id, NULL FROM coded; -- three letters
    """
    silver = make_silver(
        spark, [{"product_id": 1, "sku": "ABC"}, {"product_id": 2, "sku": "x"}]
    )
    violations_df = sql_rules.check_sql_rules(write_sql_rule(tmp_path, query), silver)
    assert values(violations_df) == [
        ("sku_format", "warning", "2", None, "silver_products")
    ]
    assert not spark.catalog.tableExists("silver_products")


@pytest.mark.parametrize(
    ("query", "target", "complaint"),
    [
        ("SELECT 1, 2, 3", "silver_products", "gives 3 columns"),
        ("SELECT 1, 2, 3, 4", "products", "not a folder named after a silver table"),
    ],
)
def test_sql_rule_with_wrong_column_count_or_directory_raises(
    spark, tmp_path, query, target, complaint
):
    with pytest.raises(sql_rules.RuleError, match=complaint):
        sql_rules.check_sql_rules(
            write_sql_rule(tmp_path, query, target), make_silver(spark)
        )


def test_profile_of_empty_tables_has_one_row_per_column(spark):
    rows = values(profile.profile_columns(make_silver(spark).by_name()))
    assert [row[2:] for row in rows] == [(0, 0, 0, 0, 0, None, None)] * 30
