"""Snapshots of the daily extracts, holding the latest loadable record per run and id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tillhouse.feed.payloads import FEED_ORDER, project_latest_pages, filter_by_entity
from tillhouse.feed.records import extract_loadable_elements
from tillhouse.operators.rows import last_per_key


def build_product_snapshots(payloads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `run_id` and `product_id`, with the given product columns."""
    return _build_snapshots(payloads, "products", "product_id", columns)


def build_cart_snapshots(payloads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `run_id` and `cart_id`, with the given cart columns."""
    return _build_snapshots(payloads, "carts", "cart_id", columns)


def _build_snapshots(
    payloads: DataFrame, entity: str, key: str, columns: tuple[str, ...]
) -> DataFrame:
    records = extract_loadable_elements(entity, key, *columns)
    pages = project_latest_pages(
        filter_by_entity(payloads, entity), records, for_typing=True
    )
    candidates = pages.select("run_id", "page_no", inline("digest"))
    return last_per_key(candidates, ["run_id", key], FEED_ORDER).select(
        "run_id", key, *columns
    )
