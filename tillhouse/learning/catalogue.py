"""Predict missing categories and brands using naive Bayes on words and price bands.

Every fifth product id is held out of training, so accuracy can be measured from each result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    floor,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from tillhouse.functions.text import trim_to_null
from tillhouse.learning.naive_bayes import classify

HOLDOUT_MODULUS = 5


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category from its title, brand and price.

    `label` is the normalized actual category. `split` is `train`, `test` or, for a blank category,
    `unlabelled`.
    """
    label = lower(trim_to_null(col("category")))
    examples = products.select(
        "product_id",
        _assign_split(label, "unlabelled"),
        label.alias("label"),
        _tokens("brand"),
    )
    return classify(examples, "product_id")


def suggest_brands(products: DataFrame) -> DataFrame:
    """Suggest a brand for products in the `missing` (null or blank brand) and `test` splits."""
    label = when(trim_to_null(col("brand")).isNotNull(), col("brand"))
    examples = products.select(
        "product_id",
        _assign_split(label, "missing"),
        "brand",
        label.alias("label"),
        _tokens("category"),
    )
    suggestions = classify(examples, "product_id").filter(col("split") != "train")
    return suggestions.drop("label").withColumnRenamed("predicted", "suggested_brand")


def _assign_split(label: Column, unlabelled_split: str) -> Column:
    is_holdout = col("product_id") % HOLDOUT_MODULUS == 0
    split = (
        when(label.isNull(), unlabelled_split)
        .when(is_holdout, "test")
        .otherwise("train")
    )
    return split.alias("split")


def _tokens(attribute: str) -> Column:
    """Build tokens from the title words, a log-scale price band and the whole `attribute` value."""
    words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0)
    price_band = concat(lit("price:"), floor(2 * log1p(F.abs("price"))))
    attribute_token = concat(lit(f"{attribute}:"), lower(trim_to_null(col(attribute))))
    return concat(words, array_compact(array(price_band, attribute_token))).alias(
        "tokens"
    )
