"""Market basket analysis. Ignores quantities; includes unknown products and very large carts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    greatest,
    least,
    size,
    struct,
)

from tillhouse.operators.cooccurrence import find_frequent_pairs, frequent_sets
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.rows import join_aggregate


def compute_pair_affinity(items: DataFrame, min_carts: int = 5) -> DataFrame:
    """Compute support count, confidence and lift for product pairs in at least `min_carts` carts."""
    shared_carts = col("shared_carts")
    carts_a = col("carts_a")
    carts_b = col("carts_b")
    total_carts = items.agg(count_distinct("cart_id")).scalar()
    return _count_product_pairs(items, min_carts).withColumns(
        {
            "confidence_ab": shared_carts / carts_a,
            "confidence_ba": shared_carts / carts_b,
            "lift": shared_carts.cast("double")
            * total_carts
            / (carts_a.cast("double") * carts_b),
        }
    )


def find_similar_products(
    items: DataFrame, min_similarity: float = 0.2, min_carts: int = 10
) -> DataFrame:
    """Find product pairs whose cart sets have a Jaccard similarity of at least `min_similarity`.

    Each product must appear in at least `min_carts` carts. The result is exact: two sets of at
    least m carts with similarity t share at least 2mt / (1 + t) carts, which reduces the search to
    frequent pair mining. With a low threshold and small carts, this generates fewer candidates
    than MinHash LSH would.
    """
    min_shared_carts = math.ceil(
        round(2 * min_carts * min_similarity / (1 + min_similarity), 9)
    )
    cart_counts = _to_basket_items(items).groupBy("item").agg(count("*").alias("carts"))
    frequent_items = join_aggregate(
        _to_basket_items(items), cart_counts.filter(col("carts") >= min_carts), ["item"]
    )
    frequent_items = frequent_items.select(
        "basket", struct("item", "carts").alias("item")
    )
    # The ratio of the set sizes is an upper bound on similarity, which prunes most best-seller pairs.
    size_filter = (
        least("a.carts", "b.carts") / greatest("a.carts", "b.carts") >= min_similarity
    )
    union_size = col("a.carts") + col("b.carts") - col("baskets")
    return (
        find_frequent_pairs(
            frequent_items, max(min_shared_carts, 1), wanted=size_filter
        )
        .select("a.item", "b.item", "baskets", col("baskets") / union_size)
        .toDF("product_a", "product_b", "shared_carts", "similarity")
        .filter(col("similarity") >= min_similarity)
    )


def find_frequent_itemsets(
    items: DataFrame, min_carts: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` products that appear in at least `min_carts` carts."""
    return frequent_sets(_to_basket_items(items), min_carts, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("carts"),
    )


def compute_product_centrality(items: DataFrame, min_carts: int = 2) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared cart count."""
    edges = find_frequent_pairs(_to_basket_items(items), min_carts).withColumnRenamed(
        "baskets", "weight"
    )
    return pagerank(edges).withColumnRenamed("node", "product_id")


def _to_basket_items(items: DataFrame) -> DataFrame:
    return items.select(col("cart_id").alias("basket"), col("product_id").alias("item"))


def _count_product_pairs(items: DataFrame, min_carts: int) -> DataFrame:
    cart_counts = items.groupBy("product_id").count()
    pairs = find_frequent_pairs(_to_basket_items(items), min_carts)
    pairs = pairs.toDF("product_a", "product_b", "shared_carts")
    pairs = join_aggregate(
        pairs, cart_counts.toDF("product_a", "carts_a"), ["product_a"]
    )
    pairs = join_aggregate(
        pairs, cart_counts.toDF("product_b", "carts_b"), ["product_b"]
    )
    return pairs.select("product_a", "product_b", "shared_carts", "carts_a", "carts_b")
