"""Machine learning queries, each of which trains a model on the input tables and scores them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import anomalies, catalogue, recommend, segments
from tillhouse.sources.folder import TableFolder


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, holding out each user's last cart for evaluation."""
    source = TableFolder(spark, data_dir)
    train_df = recommend.split_last_carts(source.silver.items).filter("NOT held_out")
    return recommend.recommend(train_df, source.silver.products)


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title, brand and price."""
    return catalogue.predict_categories(TableFolder(spark, data_dir).silver.products)


def impute_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a brand for products that lack one, and for those in the holdout set."""
    return catalogue.suggest_brands(TableFolder(spark, data_dir).silver.products)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by purchasing behaviour."""
    return segments.segment_users(TableFolder(spark, data_dir).silver.items)


def cart_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart's anomaly score and its most anomalous feature."""
    return anomalies.compute_anomaly_scores(TableFolder(spark, data_dir).silver)
