"""Table definitions for the warehouse's bronze, silver, gold and audit layers.

Gold and quality gate columns keep the French names used by the shop's dashboards: *panier* is a
cart, *nb* a count, *ca brut* and *ca net* are gross and net revenue, *remise* is a discount,
*quantite vendue* the units sold and *rang* a rank.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tillhouse.sources.scratch import saved

IDS_PER_BLOCK = 2**24
MAX_BLOCKS = 4096


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, unique key and non-nullable columns.

    `partition` is an optional SQL expression that must never evaluate to null. Rows with the same
    value form a partition, which is stored separately and can be read or overwritten on its own.
    Equality ignores `columns` and `partition`, so a widened or partitioned copy equals the original.
    """

    name: str
    columns: Mapping[str, str] = field(compare=False)
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    partition: str | None = field(default=None, compare=False)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, as accepted by Spark's readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def widened(self, extra_columns: Mapping[str, str]) -> Self:
        """Return a copy with `extra_columns` appended, skipping any that already exist."""
        new_columns = {
            name: dtype
            for name, dtype in extra_columns.items()
            if name not in self.columns
        }
        return replace(self, columns={**self.columns, **new_columns})

    def partitioned_by(self, expression: str | None) -> Self:
        """Return a copy with the given partition expression."""
        return replace(self, partition=expression)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema; an invalid cast fails the job."""
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return rows.selectExpr(*casts)

    def of_values(self, spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
        """Build a small DataFrame from tuples of literal values, given in column order."""
        structs = [
            struct(*(lit(value) for value in row)).cast(f"struct<{self.ddl}>")
            for row in rows
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*structs)))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)


def block_partition_expr(id_column: str, ids_per_block: int = IDS_PER_BLOCK) -> str:
    """Return an expression that groups contiguous ID blocks into a bounded number of partitions.

    IDs are assigned sequentially and a batch holds mostly recent ones, so it touches few partitions.
    """
    return f"pmod({id_column} div {ids_per_block}, {MAX_BLOCKS})"


def day_partition_expr(timestamp_column: str) -> str:
    """Return an expression that partitions a timestamp column by UTC days since the epoch."""
    return f"floor(unix_seconds({timestamp_column}) / 86400)"


class SilverTables:
    """The three silver tables as DataFrames, each loaded lazily with `read_table` and memoized."""

    def __init__(self, read_table: Callable[[Table], DataFrame]) -> None:
        self._read = cache(read_table)
        self._store = cache(lambda build_view: saved(build_view(self)))
        self._storing: dict[Callable, Lock] = {}

    @property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self._read(SILVER_PRODUCTS)

    @property
    def carts(self) -> DataFrame:
        """The cart headers."""
        return self._read(SILVER_CARTS)

    @property
    def items(self) -> DataFrame:
        """The cart line items, one row per cart and product."""
        return self._read(SILVER_CART_ITEMS)

    def stored(self, build_view: Callable[[Self], DataFrame]) -> DataFrame:
        """Materialize a view of these tables once and reuse the result for all callers."""
        with self._storing.setdefault(build_view, Lock()):
            return self._store(build_view)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all three DataFrames, keyed by table name."""
        return {table.name: self._read(table) for table in SILVER_TABLES}


FEED_PAYLOADS = Table(
    "feed_payloads",
    {
        "payload_id": "bigint",
        "entity": "string",
        "run_id": "string",
        "page_no": "bigint",
        "attempt": "int",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("payload_id",),
    required=("payload_id", "entity", "run_id", "page_no", "attempt", "fetched_at"),
)


def _define_bronze_table(name: str, key: str) -> Table:
    """Define a bronze table holding each raw record, its first load time and its latest payload ID."""
    columns = {
        key: "bigint",
        "content": "string",
        "loaded_at": "timestamp_ntz",
        "fetched_at": "timestamp",
        "payload_id": "bigint",
        "record_no": "int",
    }
    return Table(name, columns, key=(key,), required=(key, "content"))


BRONZE_PRODUCTS = _define_bronze_table("bronze_products", "product_id")
BRONZE_CARTS = _define_bronze_table("bronze_carts", "cart_id").partitioned_by(
    block_partition_expr("cart_id")
)

SILVER_PRODUCTS = Table(
    "silver_products",
    {
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "brand": "string",
        "sku": "string",
        "price": "decimal(10,2)",
        "discount_percentage": "decimal(5,2)",
        "rating": "decimal(3,2)",
        "stock": "int",
        "availability_status": "string",
        "minimum_order_quantity": "int",
        "source_created_at": "timestamp",
        "source_updated_at": "timestamp",
        "transformed_at": "timestamp",
    },
    key=("product_id",),
    required=("product_id", "title", "category", "price"),
)

# An upsert updates a product's mutable columns; immutable columns keep their initial values.
MUTABLE_PRODUCT_COLUMNS = ("title", "price", "stock", "source_updated_at")
IMMUTABLE_PRODUCT_COLUMNS = tuple(
    name
    for name in SILVER_PRODUCTS.columns
    if name not in ("product_id", "transformed_at", *MUTABLE_PRODUCT_COLUMNS)
)

SILVER_CARTS = Table(
    "silver_carts",
    {
        "cart_id": "bigint",
        "user_id": "bigint",
        "total": "decimal(12,2)",
        "discounted_total": "decimal(12,2)",
        "total_products": "int",
        "total_quantity": "int",
        "transformed_at": "timestamp",
    },
    key=("cart_id",),
    required=("cart_id", "user_id"),
    partition=block_partition_expr("cart_id"),
)

SILVER_CART_ITEMS = Table(
    "silver_cart_items",
    {
        "cart_id": "bigint",
        "product_id": "bigint",
        "user_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_percentage": "decimal(5,2)",
        "line_total": "decimal(12,2)",
        "line_discounted_total": "decimal(12,2)",
        "transformed_at": "timestamp",
    },
    key=("cart_id", "product_id"),
    required=("cart_id", "product_id", "user_id", "quantity", "unit_price"),
    partition=block_partition_expr("cart_id"),
)

GOLD_SALES_BY_CATEGORY = Table(
    "gold_sales_by_category",
    {
        "category": "string",
        "nb_produits": "int",
        "nb_paniers": "int",
        "quantite_vendue": "bigint",
        "ca_brut": "decimal(14,2)",
        "ca_net": "decimal(14,2)",
        "remise_moyenne_pct": "decimal(5,2)",
        "panier_moyen": "decimal(12,2)",
        "computed_at": "timestamp",
    },
    key=("category",),
    required=("category",),
)

GOLD_TOP_PRODUCTS = Table(
    "gold_top_products",
    {
        "rang": "int",
        "product_id": "bigint",
        "title": "string",
        "category": "string",
        "brand": "string",
        "quantite_vendue": "bigint",
        "ca_net": "decimal(14,2)",
        "nb_paniers": "int",
        "computed_at": "timestamp",
    },
    key=("rang",),
    required=("rang", "product_id", "title", "category"),
)

QUALITY_CHECK_LOG = Table(
    "quality_check_log",
    {
        "id": "bigint",
        "run_id": "string",
        "target_table": "string",
        "rule_name": "string",
        "severity": "string",
        "entity_key": "string",
        "details": "string",
        "checked_at": "timestamp",
    },
    key=("id",),
    required=("id", "run_id", "target_table", "rule_name", "severity"),
    partition="run_id",
)

QUALITY_REJECTS = Table(
    "quality_rejects",
    {
        "id": "bigint",
        "run_id": "string",
        "target_table": "string",
        "rule_name": "string",
        "entity_key": "string",
        "details": "string",
        "rejected_at": "timestamp",
    },
    key=("id",),
    required=("id", "run_id", "target_table", "rule_name"),
    partition="run_id",
)

QUALITY_RULES = Table(
    "quality_rules",
    {"rule_name": "string", "target_table": "string", "severity": "string"},
    key=("rule_name",),
    required=("rule_name", "target_table", "severity"),
)

# Quality gate results per run and silver table. *Rejets* are rejects and *avertissements* warnings.
QUALITY_VERDICTS = Table(
    "quality_verdicts",
    {
        "run_id": "string",
        "target_table": "string",
        "total_rows": "bigint",
        "upserted_rows": "bigint",
        "blocking": "bigint",
        "blocking_rules": "string",
        "rejets": "bigint",
        "avertissements": "bigint",
        "taux_rejet": "decimal(10,4)",
        "verdict": "string",
        "checked_at": "timestamp",
    },
    key=("run_id", "target_table"),
    partition="run_id",
)

# State of the gold layer at the end of each run: the run that published it and its net revenue.
GOLD_HISTORY = Table(
    "gold_history",
    {"run_id": "string", "gold_run_id": "string", "gold_ca_net": "decimal(22,2)"},
    key=("run_id",),
    partition="run_id",
)

# Data rejected before bronze: whole responses (null record_no) and records without an ID.
FEED_REJECTS = Table(
    "feed_rejects",
    {
        "payload_id": "bigint",
        "record_no": "int",
        "entity": "string",
        "run_id": "string",
        "reason": "string",
        "content": "string",
    },
    key=("payload_id", "record_no"),
    partition="concat(entity, '/', run_id)",
)

# Records that remain in bronze because they violate silver's types or constraints.
UNLOADABLE_RECORDS = Table(
    "unloadable_records",
    {
        "source_table": "string",
        "record_key": "bigint",
        "reason": "string",
        "fields": "string",
        "content": "string",
    },
    key=("source_table", "record_key"),
    partition="source_table",
)

# Records that a streaming job could not load into silver, one row per delivery.
UNLOADABLE_DELIVERIES = replace(
    FEED_REJECTS.widened({"record_id": "bigint", "fields": "string"}),
    name="unloadable_deliveries",
)

# Record counts of each run's extracts, and whether they passed the upstream gate.
EXTRACT_VOLUMES = Table(
    "extract_volumes",
    {
        "entity": "string",
        "run_id": "string",
        "records": "bigint",
        "previous_records": "bigint",
        "drift": "double",
        "verdict": "string",
    },
    key=("entity", "run_id"),
)

# Ingestion also stores each record's run_id, so that replaying an earlier run cannot overwrite it.
BRONZE_BY_ENTITY = {
    "products": BRONZE_PRODUCTS.widened({"run_id": "string"}),
    "carts": BRONZE_CARTS.widened({"run_id": "string"}),
}
SILVER_BY_ENTITY = {
    "products": (SILVER_PRODUCTS,),
    "carts": (SILVER_CARTS, SILVER_CART_ITEMS),
}
ENTITIES = tuple(BRONZE_BY_ENTITY)

BRONZE_TABLES = (BRONZE_PRODUCTS, BRONZE_CARTS)
SILVER_TABLES = (SILVER_PRODUCTS, SILVER_CARTS, SILVER_CART_ITEMS)
AUDIT_TABLES = (QUALITY_CHECK_LOG, QUALITY_REJECTS)
GOLD_TABLES = (GOLD_SALES_BY_CATEGORY, GOLD_TOP_PRODUCTS)
CORE_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *AUDIT_TABLES, *GOLD_TABLES)

# Tables that grow with every cart, partitioned by ID block so a load rewrites only recent blocks.
BLOCK_PARTITIONED_CART_TABLES = (BRONZE_CARTS, SILVER_CARTS, SILVER_CART_ITEMS)
