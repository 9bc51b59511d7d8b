"""Test that sketch-based estimates stay within their documented error bounds."""

import pytest

from tests.builders import make_silver
from tests.helpers import values
from tillhouse.analytics import estimates
from tillhouse.queries import reports

SALES_JOIN = "silver_cart_items JOIN silver_products USING (product_id)"


def test_approx_reach_is_within_five_percent(spark, sample, duck):
    exact_rows = duck.sql(
        f"""SELECT category, count(*), count(DISTINCT cart_id), count(DISTINCT user_id)
            FROM {SALES_JOIN} GROUP BY category"""
    ).fetchall()
    assert values(reports.approx_category_reach(spark, sample)) == [
        (
            category,
            line_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for category, line_count, *distinct_counts in sorted(exact_rows)
    ]


def test_merging_duplicate_sketches_does_not_change_estimates(spark, warehouse):
    items = [{"cart_id": cart_id, "product_id": 1} for cart_id in range(30)]
    silver = make_silver(spark, products=[{"product_id": 1}], items=items)
    estimates.store_daily_reach(warehouse, silver.items, silver.products)
    sketches_df = warehouse.read(estimates.CATEGORY_REACH)
    reach_df = estimates.estimate_category_reach(sketches_df.union(sketches_df))
    assert values(reach_df, "approx_carts", "approx_users") == [(30, 1)]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sample, duck):
    exact_rows = duck.sql(f"""SELECT category, list(net) FROM (
                SELECT category, sum(line_discounted_total) AS net
                FROM {SALES_JOIN} GROUP BY category, cart_id HAVING net IS NOT NULL
            ) GROUP BY category""").fetchall()
    estimated_rows = values(reports.approx_basket_quantiles(spark, sample))
    for (category, basket_totals), row in zip(
        sorted(exact_rows), estimated_rows, strict=True
    ):
        assert row[:2] == (category, len(basket_totals))
        for quantile, value in zip(estimates.QUANTILES.values(), row[2:], strict=True):
            assert value in basket_totals
            assert (
                sum(total < value for total in basket_totals) / len(basket_totals)
                <= quantile + 0.002
            )
            assert (
                sum(total <= value for total in basket_totals) / len(basket_totals)
                >= quantile - 0.002
            )


def assert_heavy_keys(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count > 0.001 * total} <= {
        r[0] for r in heavy_hitters
    }
    for key, estimate, total_lines in heavy_hitters:
        assert exact_counts[key] >= 0.0005 * total
        assert abs(estimate - exact_counts[key]) <= 0.0005 * total
        assert total_lines == total


@pytest.mark.parametrize("column", ["product_id", "user_id"])
def test_finds_heavy_hitters_in_sample_data(spark, sample, duck, column):
    exact_rows = duck.sql(
        f"SELECT {column}, count(*) FROM silver_cart_items GROUP BY 1"
    ).fetchall()
    heavy_hitters_df = reports.approx_heavy_keys(spark, sample).filter(
        f"key_column = '{column}'"
    )
    assert_heavy_keys(values(heavy_hitters_df.drop("key_column")), dict(exact_rows))


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(300_000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, -floor(sqrt(abs(hash(id)) % 100000)), id) AS key"
    )
    heavy_hitters_df = estimates.find_heavy_hitters(df, ["key"]).drop("key_column")
    assert_heavy_keys(values(heavy_hitters_df), dict(values(df.groupBy("key").count())))
