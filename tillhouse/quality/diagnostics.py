"""Diagnostics for issues that keys and fixed rules miss: duplicates, stale columns, unit errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    min_by,
    size,
    struct,
    upper,
    when,
    xxhash64,
)

from tillhouse.feed import bronze
from tillhouse.feed.records import (
    LINE_COLUMNS,
    PRODUCT_VALUE_COLUMNS,
    explode_raw_lines,
)
from tillhouse.functions.fields import read_field
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.text import list_changed_fields, trim_to_null
from tillhouse.operators.components import group_by_shared_label
from tillhouse.operators.ordered import exact_median
from tillhouse.operators.rows import (
    join_aggregate,
    last_per_key,
    join_old_and_new,
    union_by_name,
)
from tillhouse.sources.scratch import saved
from tillhouse.tables import MUTABLE_PRODUCT_COLUMNS, IMMUTABLE_PRODUCT_COLUMNS


def find_repeated_lines(bronze_carts: DataFrame) -> DataFrame:
    """Find products on several lines of one cart, and the quantity lost by keeping only the first.

    `kind` is `price_conflict` if the lines have different prices, `identical` if all their values
    match, which suggests a technical duplicate, and otherwise `split`.
    """
    lines_if_duplicated = when(size("items") < size("lines"), col("lines")).alias(
        "lines"
    )
    lines = explode_raw_lines(
        bronze.get_current_carts(bronze_carts, lines_if_duplicated)
    )
    values = struct(*LINE_COLUMNS)
    quantity = coalesce("quantity", lit(0))
    kind = (
        when(F.min("unit_price") != F.max("unit_price"), "price_conflict")
        .when(F.min(values) == F.max(values), "identical")
        .otherwise("split")
    )
    return (
        lines.groupBy("cart_id", "product_id")
        .agg(
            count("*").cast("int").alias("line_count"),
            kind.alias("kind"),
            F.sum(quantity).alias("quantity"),
            (F.sum(quantity) - min_by(quantity, "line_no")).alias("quantity_lost"),
        )
        .filter(col("line_count") > 1)
    )


def diff_bronze_and_silver(
    bronze_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the products that differ between bronze and silver.

    `pending_columns` will be updated by the next load. `stale_columns` never will be, because
    they are immutable once the product is inserted.
    """
    silver_row = col("old")
    bronze_row = col("new")
    in_both = silver_row.isNotNull() & bronze_row.isNotNull()
    state = when(in_both, "different").when(silver_row.isNull(), "only_bronze")
    pending_columns = list_changed_fields(
        silver_row, bronze_row, MUTABLE_PRODUCT_COLUMNS
    )
    stale_columns = list_changed_fields(
        silver_row, bronze_row, IMMUTABLE_PRODUCT_COLUMNS
    )
    joined = join_old_and_new(
        products.select("product_id", *PRODUCT_VALUE_COLUMNS),
        bronze.get_current_products(bronze_products, *PRODUCT_VALUE_COLUMNS),
        ["product_id"],
    )
    return joined.filter(~silver_row.eqNullSafe(bronze_row)).select(
        "product_id",
        state.otherwise("only_silver").alias("state"),
        when(in_both, pending_columns).alias("pending_columns"),
        when(in_both, stale_columns).alias("stale_columns"),
    )


def find_resubmitted_carts(carts: DataFrame, items: DataFrame) -> DataFrame:
    """Find carts with the same user, products and quantities as a cart with a smaller id.

    Candidates are grouped by an order-independent fingerprint, then verified by joining their
    lines to those of the group's first cart. Mismatches are regrouped, so an extra pass is only
    needed after a hash collision. Neither a cart's lines nor a group's carts are ever collected.
    """
    fingerprint = bit_xor(_line_hash()).alias("fingerprint")
    fingerprints = items.groupBy("cart_id").agg(count("*").alias("lines"), fingerprint)
    candidates = carts.select("cart_id", "user_id", "discounted_total").join(
        fingerprints, "cart_id"
    )
    lines = items.select("cart_id", "product_id", "quantity")
    match_dfs = []
    while not match_dfs or not candidates.isEmpty():
        compared = saved(_compare_with_original_cart(saved(candidates), lines))
        match_dfs.append(compared.filter("equal"))
        candidates = compared.filter("NOT equal").select(candidates.columns)

    duplicates = union_by_name(match_dfs)
    group_sizes = duplicates.groupBy("original_cart_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return join_aggregate(duplicates, group_sizes, ["original_cart_id"]).select(
        "cart_id", "user_id", "original_cart_id", "group_size", "discounted_total"
    )


def _line_hash() -> Column:
    return xxhash64("product_id", "quantity")


def _compare_with_original_cart(carts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all but each group's first cart, with `original_cart_id` and an `equal` flag."""
    group_key = ["user_id", "lines", "fingerprint"]
    originals = carts.groupBy(group_key).agg(F.min("cart_id").alias("original_cart_id"))
    candidates = saved(
        join_aggregate(carts, originals, group_key).filter(
            "cart_id != original_cart_id"
        )
    )
    original_lines = lines.withColumnRenamed("cart_id", "original_cart_id")
    original_lines = original_lines.join(candidates, "original_cart_id", "left_semi")
    mismatches = (
        lines.join(candidates.select("cart_id", "original_cart_id"), "cart_id")
        .join(original_lines, original_lines.columns, "left_anti")
        .select("cart_id", lit(False).alias("equal"))
        .distinct()
    )
    return candidates.join(mismatches, "cart_id", "left").fillna({"equal": True})


def headers_without_lines(carts: DataFrame, items: DataFrame) -> DataFrame:
    """Find cart headers that have a non-zero total or quantity but no lines.

    Reconciliation only checks carts with lines, so these pass even though their revenue is missing
    from gold.
    """
    nonzero_headers = carts.filter("total != 0 OR total_quantity != 0")
    return nonzero_headers.join(
        items.select("cart_id").distinct(), "cart_id", "left_anti"
    ).select("cart_id", "user_id", "total", "discounted_total", "total_quantity")


def find_unknown_products(
    items: DataFrame, products: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Find sold products that are not in the catalogue, with the sales missing from gold.

    `cause` indicates the fix: `not_loaded_yet` resolves on the next load, `unloadable` needs the
    listed `fields` corrected at the source, and `never_delivered` needs the product fetched.
    """
    sales = items.groupBy("product_id").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        sum_or_zero("line_discounted_total").alias("net"),
    )
    # Fall back to the bronze key when a record's id cannot be parsed.
    bronze_records = bronze.parse_bronze(bronze_products, "products").select(
        coalesce("product_id", "record_key").alias("product_id"),
        isnull("reason").alias("loadable"),
        "record_key",
        "fields",
    )
    deduplicated = last_per_key(
        bronze_records, ["product_id"], ["loadable", "record_key"]
    )
    cause = when(col("loadable"), "not_loaded_yet").when(~col("loadable"), "unloadable")
    return (
        sales.join(products, "product_id", "left_anti")
        .join(deduplicated, "product_id", "left")
        .select(
            *sales.columns, cause.otherwise("never_delivered").alias("cause"), "fields"
        )
    )


def find_price_outliers(
    items: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find lines priced more than `factor` times above or below their product's exact median.

    Only positive prices are considered, and only products with at least `min_lines` such lines.
    """
    price = col("unit_price")
    median = col("median_price")
    priced_items = items.filter(price > 0)
    medians = exact_median(
        priced_items, "product_id", "unit_price", bucket_width=1000
    ).select(
        "product_id",
        col("median").cast("decimal(11,3)").alias("median_price"),
        col("size").alias("product_lines"),
    )
    return (
        join_aggregate(
            priced_items,
            medians.filter(col("product_lines") >= min_lines),
            ["product_id"],
        )
        .filter((price > median * factor) | (price * factor < median))
        .select("cart_id", "product_id", price, median, "product_lines")
    )


def find_duplicate_products(bronze_products: DataFrame) -> DataFrame:
    """Assign every product to a connected component, linking products by shared SKU or barcode.

    Matching ignores case and surrounding whitespace, and a SKU never matches a barcode. `group_id`
    is the smallest product id in the component.
    """
    codes = {
        "sku": col("sku"),
        "barcode": read_field(col("record"), "meta.barcode", "string"),
    }
    labels = [
        concat(lit(f"{code_type}:"), upper(trim_to_null(code)))
        for code_type, code in codes.items()
    ]
    products = bronze.get_current_products(
        bronze_products, array(*labels).alias("codes")
    )
    return group_by_shared_label(products, "product_id", "codes")
