"""Revenue bridge that reconciles net revenue in the cart headers with gold, to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, ifnull, inline, lit, struct

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.rows import union_by_name
from tillhouse.tables import SilverTables


def build_revenue_bridge(silver: SilverTables) -> DataFrame:
    """Build a six-step bridge from header to gold net revenue. The first five sum to the last.

    `entities` counts what contributes to a step: carts in the first four, products in the last
    two. Null amounts count as 0. The rules reconcile only gross amounts, and only where a cart
    has both a header and lines, so none of these differences fails a gate by itself.
    """
    lines_net = sum_or_zero("line_discounted_total").alias("on_lines")
    headers = silver.carts.select(
        "cart_id", ifnull("discounted_total", lit(0)).alias("stated")
    )
    carts = headers.join(
        silver.items.groupBy("cart_id").agg(lines_net), "cart_id", "full"
    )
    catalogue = silver.products.select("product_id", lit(True).alias("known"))
    product_sales = silver.items.groupBy("product_id").agg(lines_net)
    products = product_sales.join(catalogue, "product_id", "left")

    cart_steps = {
        "stated_by_headers": "stated",
        "headers_without_lines": "if(on_lines IS NULL, -stated, NULL)",
        "headers_differing_from_lines": "nullif(on_lines - stated, 0)",
        "lines_without_header": "if(stated IS NULL, on_lines, NULL)",
    }
    product_steps = {
        "lines_of_unknown_products": "if(known, NULL, -on_lines)",
        "shown_in_gold": "if(known, on_lines, NULL)",
    }
    return union_by_name(
        [
            _aggregate_bridge_steps(carts, cart_steps, 1),
            _aggregate_bridge_steps(products, product_steps, 5),
        ]
    )


def _aggregate_bridge_steps(
    df: DataFrame, amount_exprs: dict[str, str], first_step_no: int
) -> DataFrame:
    """Aggregate all amount expressions in a single pass and return one row per step."""
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(step).alias("step"),
            count(expr(amount_expr)).alias("entities"),
            sum_or_zero(expr(amount_expr)).alias("net"),
        )
        for step_no, (step, amount_expr) in enumerate(
            amount_exprs.items(), start=first_step_no
        )
    ]
    return df.agg(array(*steps).alias("steps")).select(inline("steps"))
