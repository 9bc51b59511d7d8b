"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from tillhouse import tables
from tillhouse.feed.records import filter_loadable, parse_records
from tillhouse.operators.rows import join_aggregate
from tillhouse.queries import audits, feed, models, quality, reports, silver
from tillhouse.sources.scratch import saved

LAZY_QUERIES = [
    feed.validate_payloads,
    feed.bronze_volume_check,
    feed.completeness_drift,
    silver.explode_cart_lines,
    quality.quality_gate,
    audits.quality_rule_report,
    audits.violation_episodes,
    audits.rule_spike_alerts,
    audits.silver_column_profile,
    audits.bronze_silver_differences,
    reports.strict_sales_by_category,
    reports.category_brand_rollup,
    reports.stock_against_demand,
    reports.user_purchase_summary,
]


@pytest.fixture
def plan_of(spark, sample, capsys, setting):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(plan_of, query):
    assert not re.search("Cartesian|Broadcast|EvalPython|InPandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [feed.validate_payloads, feed.completeness_drift, silver.explode_cart_lines],
)
def test_json_is_parsed_once_across_fields_and_filters(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


@pytest.mark.parametrize(
    ("entity", "field"), [("products", "rating"), ("carts", "totalQuantity")]
)
def test_top_level_field_is_parsed_once_in_a_projection(plan_of, entity, field):
    def query_loadable_records(spark, _):
        records_df = spark.range(2).selectExpr("parse_json(string(id)) AS record")
        return filter_loadable(parse_records(records_df, entity))

    extract_pattern = rf"regexp_extract\((?:cast\()?raw_fields#\d+\.{field}\b"
    (plan_node,) = (
        node
        for node in plan_of(query_loadable_records).split("\n\n")
        if re.search(extract_pattern, node)
    )
    assert (
        re.match(r"\s*\(\d+\) Project", plan_node)
        and len(re.findall(extract_pattern, plan_node)) == 1
    )


def test_rules_on_the_same_rows_share_one_scan(plan_of):
    plan = plan_of(quality.item_line_rules)
    assert plan.count("ReadSchema") == 1 and "Exchange" not in plan


def test_item_rules_join_cart_headers_once_and_catalogue_by_distinct_ids(
    plan_of, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        tables, "saved", lambda df: materialized_dfs.append(df) or saved(df)
    )
    final_plan = plan_of(quality.check_silver_cart_items)
    plans = [plan_of(lambda *_: df) for df in materialized_dfs]

    assert (
        "silver_carts.parquet" not in final_plan
        and "silver_products.parquet" not in final_plan
    )
    for table, join_key in [
        ("silver_carts", "cart_id"),
        ("silver_products", "product_id"),
    ]:
        [plan] = [plan for plan in plans if f"{table}.parquet" in plan]
        assert plan.count("Join type") == 1 and f"Keys [1]: [{join_key}#" in plan


def test_cart_items_are_not_shuffled_to_look_up_a_few_violations(spark, sample, capsys):
    quality.check_silver_cart_items(spark, sample).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_strict_sales_scans_cart_items_once(plan_of):
    assert (
        plan_of(reports.strict_sales_by_category).count("silver_cart_items.parquet")
        == 1
    )


def test_heavy_hitter_sketches_are_merged_in_two_stages(plan_of):
    plan = plan_of(reports.approx_heavy_keys)
    assert "hashpartitioning(group" in plan and "approx_top_k_combine" in plan


def test_recommendation_candidate_chunks_are_repartitioned_before_expansion(plan_of):
    repartition_pattern = r"hashpartitioning\(user_id#\w+, shelf#\w+, piece#\w+, \d+\), REPARTITION_BY_NUM"
    assert re.search(repartition_pattern, plan_of(models.recommend_products))


def test_entity_filter_is_pushed_down_to_file_scan(plan_of):
    assert "EqualTo(entity,products)" in plan_of(feed.completeness_drift)


def test_product_sales_prunes_unused_columns(plan_of):
    columns = "product_id:bigint,quantity:int,line_discounted_total:decimal(12,2)"
    assert f"ReadSchema: struct<{columns}>" in plan_of(reports.product_sales)


def test_top_products_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of(reports.top_products_per_category)


def test_join_aggregate_allows_aqe_to_split_skewed_partitions(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "20")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )

    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.selectExpr("sum(count)", "max(id)")
    assert tuple(totals_df.collect()[0]) == (30_000**2 + 60_000, 89_999)
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out
