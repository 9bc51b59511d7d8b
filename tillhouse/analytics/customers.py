"""Per-user purchase metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tillhouse.functions.numbers import rounded_ratio, sum_or_zero
from tillhouse.tables import SilverTables


def summarize_purchases(silver: SilverTables) -> DataFrame:
    """Compute cart count, spend, average basket, distinct products and favourite category per user.

    Only users with a cart are included, and lines are attributed to the user on the cart header.
    The favourite category has the most units, with ties broken by name. Lines are aggregated by
    product, then by category, and finally by user to avoid skew from the guest account.
    """
    user_spend = silver.carts.groupBy("user_id").agg(
        count("*").alias("nb_paniers"), sum_or_zero("discounted_total").alias("ca_net")
    )
    category_sort_key = when(isnotnull("category"), struct(-col("units"), "category"))
    user_preferences = (
        silver.items.drop("user_id")
        .join(silver.carts.select("cart_id", "user_id"), "cart_id")
        .groupBy("user_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(silver.products.select("product_id", "category"), "product_id", "left")
        .groupBy("user_id", "category")
        .agg(count("*").alias("products"), F.sum("units").alias("units"))
        .groupBy("user_id")
        .agg(
            F.sum("products").alias("nb_produits"),
            F.min(category_sort_key)["category"].alias("favourite_category"),
        )
    )
    avg_basket = rounded_ratio(col("ca_net"), col("nb_paniers"), 2).cast(
        "decimal(12,2)"
    )
    return (
        user_spend.withColumn("panier_moyen", avg_basket)
        .join(user_preferences, "user_id", "left")
        .fillna({"nb_produits": 0})
    )
