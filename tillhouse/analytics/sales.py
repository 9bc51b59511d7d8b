"""Sales aggregations by product, category, brand, day and tag.

Lines whose product is missing from the catalogue are excluded; lines that violate other rules are
included. Sums are pre-aggregated by product before the catalogue join, which reduces a best seller
to one row per task. Only distinct counts need line-level data, and they read only the key columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc_nulls_first,
    explode,
    grouping,
    lit,
    lower,
    row_number,
    transform,
    unix_date,
    when,
)

from tillhouse.feed import bronze
from tillhouse.functions.json_values import (
    get_array_elements,
    json_type,
    parse,
    get_text,
)
from tillhouse.functions.numbers import MONEY_TYPE, rounded_ratio, sum_or_zero
from tillhouse.functions.text import trim_to_null
from tillhouse.functions.times import to_local_date
from tillhouse.operators.rows import join_aggregate, union_by_name
from tillhouse.quality import subjects
from tillhouse.quality.rulebook import get_rules_for_subjects
from tillhouse.quality.rules import REJECT, RuleSubject, violates_any_rule
from tillhouse.run import RunContext
from tillhouse.sources.scratch import saved
from tillhouse.tables import SilverTables

GOLD_MONEY_TYPE = "decimal(14,2)"
SHOP_TIME_ZONE = "Europe/Paris"
TOP_PRODUCT_COUNT = 20

# Maps each additive measure to the line-level column it sums.
ADDITIVE_MEASURES = {
    "quantite_vendue": "quantity",
    "ca_brut": "line_total",
    "ca_net": "line_discounted_total",
}


def build_sales_detail(items: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each line of a known product with the product's attributes and catalogue price."""
    return items.join(products.drop("discount_percentage"), "product_id").select(
        "cart_id",
        "product_id",
        "user_id",
        "title",
        "category",
        "brand",
        col("price").alias("catalogue_price"),
        "quantity",
        "unit_price",
        "line_total",
        "line_discounted_total",
    )


def join_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join the given catalogue columns on `product_id`, dropping rows of unknown products."""
    return df.join(products.select("product_id", *attributes), "product_id")


def compute_product_totals(items: DataFrame) -> DataFrame:
    """Sum the additive measures and count carts per product.

    `nb_paniers` is a plain row count because a product appears at most once per cart.
    """
    sums = [
        F.sum(column).alias(measure) for measure, column in ADDITIVE_MEASURES.items()
    ]
    return items.groupBy("product_id").agg(*sums, F.count("*").alias("nb_paniers"))


def aggregate_by_product(
    items: DataFrame, products: DataFrame, sold: DataFrame | None = None
) -> DataFrame:
    """Return units, net revenue and cart count for each product sold.

    Pass a precomputed `compute_product_totals(items)` as `sold` to avoid recomputing it.
    """
    attributes = ("title", "category", "brand")
    sold = compute_product_totals(items) if sold is None else sold
    return join_product_attributes(sold, products, *attributes).select(
        "product_id",
        *attributes,
        "quantite_vendue",
        col("ca_net").cast(GOLD_MONEY_TYPE),
        col("nb_paniers").cast("int"),
    )


def top_products(
    items: DataFrame,
    products: DataFrame,
    count: int = TOP_PRODUCT_COUNT,
    sold: DataFrame | None = None,
) -> DataFrame:
    """Return the top products by net revenue, ranked in `rang`, with ties broken by lowest id.

    Products with null net revenue sort first so that the missing data gets noticed.
    """
    sort_order = [desc_nulls_first("ca_net"), asc("product_id")]
    top_df = (
        aggregate_by_product(items, products, sold).orderBy(*sort_order).limit(count)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rang"), "*"
    )


def by_category(
    items: DataFrame, products: DataFrame, sold: DataFrame | None = None
) -> DataFrame:
    """Aggregate products, carts, units, revenue, discount rate and average basket per category.

    The discount rate is weighted by revenue. A cart is counted once in each category it contains.
    See `aggregate_by_product` for `sold`.
    """
    sold = compute_product_totals(items) if sold is None else sold
    totals = (
        join_product_attributes(sold, products, "category")
        .groupBy("category")
        .agg(F.count("*").alias("nb_produits"), *_sum_measures())
    )
    cart_counts = (
        join_product_attributes(items, products, "category")
        .groupBy("category")
        .agg(count_distinct("cart_id").alias("nb_paniers"))
    )
    gross, net = col("ca_brut"), col("ca_net")
    discount_pct = rounded_ratio(100 * (gross - net), gross, 2)
    return totals.join(cart_counts, "category").select(
        "category",
        col("nb_produits").cast("int"),
        col("nb_paniers").cast("int"),
        "quantite_vendue",
        gross.cast(GOLD_MONEY_TYPE),
        net.cast(GOLD_MONEY_TYPE),
        discount_pct.cast("decimal(5,2)").alias("remise_moyenne_pct"),
        rounded_ratio(net, col("nb_paniers"), 2)
        .cast("decimal(12,2)")
        .alias("panier_moyen"),
    )


def aggregate_by_category_without_rejects(
    silver: SilverTables, run: RunContext
) -> DataFrame:
    """Aggregate sales by category without rejected lines, and report the excluded totals.

    A line is excluded if the line itself, its cart header, its product or its product's SKU
    violates a reject rule. Rules are evaluated inline, so the lines are scanned only once.
    """

    def is_rejected(*rule_subjects: RuleSubject) -> Column:
        rules = [
            rule
            for rule in get_rules_for_subjects(*rule_subjects)
            if rule.severity == REJECT
        ]
        return coalesce(violates_any_rule(rules), lit(False))

    rejected_skus = subjects.SKU.rows(silver).filter(is_rejected(subjects.SKU))
    products = join_aggregate(
        silver.products.withColumn("run_at", run.now), rejected_skus, ["sku"], "left"
    )
    products = products.withColumn(
        "bad_product", is_rejected(subjects.PRODUCT, subjects.SKU)
    )
    headers = silver.carts.select("cart_id", "user_id", is_rejected(subjects.CART))
    is_line_rejected = is_rejected(subjects.LINE, subjects.LINE_WITH_HEADER)
    lines = (
        join_product_attributes(
            subjects.LINE.rows(silver), products, "category", "bad_product"
        )
        .join(
            headers.toDF("cart_id", "header_user_id", "bad_header"), "cart_id", "left"
        )
        .withColumn(
            "excluded", is_line_rejected | col("bad_product") | col("bad_header")
        )
    )

    def null_if_excluded(column: str) -> Column:
        return when(~col("excluded"), col(column))

    excluded_net = when(col("excluded"), col("line_discounted_total"))
    return lines.groupBy("category").agg(
        count_distinct(null_if_excluded("cart_id")).cast("int").alias("nb_paniers"),
        sum_or_zero(null_if_excluded("quantity"), "bigint").alias("quantite_vendue"),
        sum_or_zero(null_if_excluded("line_total"), GOLD_MONEY_TYPE).alias("ca_brut"),
        sum_or_zero(null_if_excluded("line_discounted_total"), GOLD_MONEY_TYPE).alias(
            "ca_net"
        ),
        count_if("excluded").alias("excluded_lines"),
        sum_or_zero(excluded_net, GOLD_MONEY_TYPE).alias("excluded_net"),
    )


def rollup_by_category_and_brand(items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales at three `grain` levels: `brand` within category, `category` and `all`.

    Sums, cart counts and user counts are rolled up separately. A single rollup with multiple
    distinct counts would expand every line into twelve rows before the shuffle.
    """
    dimensions = ("category", "brand")
    grain = (
        when(grouping("category") == 1, "all")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )

    def rollup_measures(df: DataFrame, *measures: Column) -> DataFrame:
        enriched_df = join_product_attributes(df, products, *dimensions)
        return enriched_df.rollup(*dimensions).agg(grain.alias("grain"), *measures)

    # Deduplicate before the join: the guest account has many lines for each best seller.
    product_users = items.select("product_id", "user_id").distinct()
    rollups = [
        rollup_measures(
            compute_product_totals(items),
            F.count("*").alias("nb_produits"),
            *_sum_measures(),
        ),
        rollup_measures(items, count_distinct("cart_id").alias("nb_paniers")),
        rollup_measures(product_users, count_distinct("user_id").alias("nb_users")),
    ]
    count_columns = ("nb_produits", "nb_paniers", "nb_users", "quantite_vendue")
    return (
        union_by_name(rollups)
        .groupBy("grain", *dimensions)
        .agg(
            *(F.max(name).alias(name) for name in count_columns),
            *(
                F.max(name).cast(MONEY_TYPE).alias(name)
                for name in ("ca_brut", "ca_net")
            ),
        )
    )


def aggregate_by_load_date(
    items: DataFrame, products: DataFrame, time_zone: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Aggregate sales per category and day, with rolling 7-day net revenue.

    Carts have no purchase date, so each line's load date is used instead.
    """
    dated_items = items.dropna(subset=["transformed_at"])
    dated_items = dated_items.withColumn(
        "load_date", to_local_date(col("transformed_at"), time_zone)
    )
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("load_date"))
        .rangeBetween(-6, 0)
    )
    return (
        join_product_attributes(dated_items, products, "category")
        .groupBy("category", "load_date")
        .agg(
            count_distinct("cart_id").alias("nb_paniers"),
            F.sum("quantity").alias("quantite_vendue"),
            sum_or_zero("line_discounted_total").alias("ca_net"),
        )
        .withColumn("net_7_days", F.sum("ca_net").over(rolling_window).cast(MONEY_TYPE))
    )


def aggregate_by_tag(bronze_products: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate product counts and sales per tag.

    Tags are trimmed and lowercased. A line counts towards every tag of its product.
    """

    def normalize_tag(tag: Column) -> Column:
        return when(json_type(tag) == "string", lower(trim_to_null(get_text(tag))))

    # Reparse the raw content: the parsed record quotes some numbers, so they look like string tags.
    distinct_tags = array_distinct(
        transform(get_array_elements(parse(col("content")), "$.tags"), normalize_tag)
    )
    tagged_products = bronze.get_current_products(
        bronze_products, distinct_tags.alias("tags")
    )
    product_tags = saved(
        tagged_products.select("product_id", explode("tags").alias("tag")).dropna()
    )
    totals = (
        product_tags.join(compute_product_totals(items), "product_id", "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("products"),
            sum_or_zero("quantite_vendue", "bigint").alias("quantite_vendue"),
            sum_or_zero("ca_net").alias("ca_net"),
        )
    )
    cart_counts = (
        items.join(product_tags, "product_id")
        .groupBy("tag")
        .agg(count_distinct("cart_id").alias("nb_paniers"))
    )
    return (
        totals.join(cart_counts, "tag", "left")
        .fillna({"nb_paniers": 0})
        .select("tag", "products", "nb_paniers", "quantite_vendue", "ca_net")
    )


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES]
