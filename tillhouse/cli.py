"""Run a warehouse job. Exits with status 1 if a quality gate fails, so a scheduler can halt."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.feed import monitoring
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import (
    daily,
    enrich,
    gold,
    guarded,
    history,
    incremental,
    repair,
    silver,
    star,
)
from tillhouse.plans.backfill import backfill
from tillhouse.plans.ingest import ingest
from tillhouse.quality import audit, gate
from tillhouse.quality.policy import QualityPolicy
from tillhouse.run import RunContext
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.envelopes import read_response_files
from tillhouse.sources.folder import stream_parquet
from tillhouse.sources.scratch import scratch_owner
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import checks, layers, monitors, prices, sales
from tillhouse.tables import (
    CORE_TABLES,
    ENTITIES,
    FEED_PAYLOADS,
    IDS_PER_BLOCK,
    QUALITY_CHECK_LOG,
    SILVER_PRODUCTS,
)

Job = Callable[[Warehouse, RunContext, Namespace], None]

TABLES = {table.name: table for table in CORE_TABLES}

# Stream factories by name. Each takes the warehouse, the input DataFrame and the quality policy.
STREAMS = {
    "bronze-products": lambda warehouse, df, _: layers.bronze_stream(
        warehouse, df, "products"
    ),
    "bronze-carts": lambda warehouse, df, _: layers.bronze_stream(
        warehouse, df, "carts"
    ),
    "silver-products": lambda warehouse, df, _: layers.silver_products_stream(
        warehouse, df
    ),
    "gated-publish": layers.gated_publish_stream,
    "category-sales": lambda warehouse, df, _: sales.category_sales_stream(
        warehouse, df, warehouse.read(SILVER_PRODUCTS)
    ),
    "cart-checks": lambda warehouse, df, _: checks.cart_checks_stream(warehouse, df),
    "orphan-lines": lambda warehouse, df, _: checks.orphan_lines_stream(warehouse, df),
    "price-changes": lambda warehouse, df, _: prices.price_changes_stream(
        warehouse, df
    ),
    "feed-health": lambda warehouse, df, _: monitors.feed_health_stream(warehouse, df),
    "gate-alerts": lambda warehouse, df, _: monitors.gate_alerts_stream(warehouse, df),
}

# The arguments that jobs can take, with their `argparse` settings.
ARGUMENTS = {
    "entity": {"choices": ENTITIES},
    "table": {"choices": TABLES},
    "name": {"help": "any table of the warehouse, or landing/<entity>"},
    "stream": {"choices": STREAMS},
    "path": {"help": "Parquet file or folder"},
    "feed": {"help": "Parquet table of responses"},
    "url": {"help": "JDBC URL"},
    "--plain-files": {
        "action": "store_true",
        "help": "the feed is a folder of <entity>/<page>.json response bodies of this run",
    },
    "--sql-rules": {"help": "folder of further rules: <silver table>/<name>.sql"},
    "--max-reject-rate": {"type": Decimal, "default": gate.MAX_REJECT_RATE},
    "--max-drift": {"type": float, "default": monitoring.MAX_VOLUME_DRIFT},
    "--dashboard": {
        "help": "JDBC URL to deliver gold to; default: <warehouse>/dashboard"
    },
    "--ids-per-block": {"type": int, "default": IDS_PER_BLOCK},
    "--delivered-only": {
        "action": "store_true",
        "help": "don't retype older bronze records",
    },
    "--stop-after": {"choices": daily.LOAD_STEPS},
    "--from-start": {"action": "store_true", "help": "don't resume an unfinished run"},
    "--every": {"help": "keep running, with a batch at intervals such as '1 minute'"},
    "--files-per-batch": {"type": int},
}
FEED_ARGS = ("feed", "--plain-files")
POLICY_ARGS = ("--sql-rules", "--max-reject-rate")
RESTART_ARGS = ("--stop-after", "--from-start")

JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def job(name: str, *arguments: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with these `ARGUMENTS`. Its docstring is the help text."""

    def register(function: Job) -> Job:
        JOBS[name] = (function, arguments)
        return function

    return register


@job(
    "daily",
    *FEED_ARGS,
    *POLICY_ARGS,
    *RESTART_ARGS,
    "--max-drift",
    "--dashboard",
    "--delivered-only",
)
def _daily(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Run the daily pipeline: volume check, bronze, silver, quality gates and dashboard export."""
    gate_results = guarded.run_guarded(
        warehouse,
        _read_payloads(warehouse, run, args),
        run,
        _build_quality_policy(args),
        dashboard=Database(warehouse.spark, args.dashboard) if args.dashboard else None,
        max_drift=args.max_drift,
        delivered_only=args.delivered_only,
        stop_after=args.stop_after,
        resume=not args.from_start,
    )
    _enforce_gates(gate_results or [])


@job("check-volume", *FEED_ARGS, "--max-drift")
def _check_volume(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Fail if the feed's latest run is empty or its volume drifts too far from the previous run."""
    monitoring.require_volume(_read_payloads(warehouse, run, args), args.max_drift)


@job("ingest", "entity", *FEED_ARGS)
def _ingest(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Land an entity's responses and upsert their records into bronze."""
    report = ingest(
        warehouse, args.entity, _read_payloads(warehouse, run, args, [args.entity]), run
    )
    print(
        f"{report.entity}: {report.records} records, {report.set_aside} elements set aside"
    )


@job("silver", *POLICY_ARGS)
def _silver(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Upsert bronze into silver, log rule violations and evaluate the quality gates."""
    _enforce_gates(silver.refresh_silver(warehouse, run, _build_quality_policy(args)))


@job("check", *POLICY_ARGS)
def _check(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Log rule violations in the current silver tables and evaluate the quality gates."""
    _enforce_gates(silver.check_silver(warehouse, run, _build_quality_policy(args)))


@job("gold")
def _gold(warehouse: Warehouse, run: RunContext, _: Namespace) -> None:
    """Reload both gold tables from silver, regardless of the quality gate results."""
    gold.publish_gold(warehouse, run)


@job("backfill", "feed", *POLICY_ARGS)
def _backfill(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Build a new warehouse from all the runs of a feed."""
    backfill(
        warehouse,
        _read_payloads(warehouse, run, args),
        run.at,
        _build_quality_policy(args),
    )


@job("rebuild")
def _rebuild(warehouse: Warehouse, run: RunContext, _: Namespace) -> None:
    """Rebuild silver and gold from bronze."""
    repair.rebuild_silver_and_gold(warehouse, run)


@job("partition-carts", "--ids-per-block")
def _partition_carts(warehouse: Warehouse, _: RunContext, args: Namespace) -> None:
    """Repartition the cart tables with a new number of ids per partition."""
    repair.repartition_carts(warehouse, args.ids_per_block)


@job("sync-items")
def _sync_items(warehouse: Warehouse, run: RunContext, _: Namespace) -> None:
    """Merge the bronze carts into the item table, deleting lines that are no longer in a cart."""
    print(f"{repair.sync_cart_items(warehouse, run).count()} lines changed")


@job("update-products", "feed")
def _update_products(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Load only the products that are new or were updated after the high-water mark."""
    incremental.load_updated_products(
        warehouse, _read_payloads(warehouse, run, args), run
    )


@job("update-totals")
def _update_totals(warehouse: Warehouse, run: RunContext, _: Namespace) -> None:
    """Load cart lines from bronze and incrementally update the per-product totals."""
    print(f"{incremental.load_carts_and_totals(warehouse, run).count()} totals moved")


@job("history", "feed")
def _history(warehouse: Warehouse, run: RunContext, args: Namespace) -> None:
    """Add the feed's new runs to the product history."""
    history.update_product_history(warehouse, _read_payloads(warehouse, run, args))


@job("star")
def _star(warehouse: Warehouse, *_: object) -> None:
    """Reload the star schema."""
    star.publish_star_schema(warehouse)


@job("migrate")
def _migrate(warehouse: Warehouse, *_: object) -> None:
    """Add barcode, weight, dimensions and image count to the product table."""
    print(f"added columns: {', '.join(enrich.migrate_products(warehouse)) or 'none'}")


@job("reviews")
def _reviews(warehouse: Warehouse, *_: object) -> None:
    """Reload the product reviews table from bronze."""
    enrich.extract_reviews(warehouse)


@job("compact-log")
def _compact_log(warehouse: Warehouse, *_: object) -> None:
    """Rewrite the audit log without duplicate entries."""
    audit.compact_log(warehouse)


@job("attach", "table", "path")
def _attach(warehouse: Warehouse, _: RunContext, args: Namespace) -> None:
    """Initialize a table from existing Parquet files without copying them."""
    warehouse.attach(TABLES[args.table], args.path)


@job("export", "table", "url")
def _export(warehouse: Warehouse, _: RunContext, args: Namespace) -> None:
    """Copy a table to a relational database."""
    table = TABLES[args.table]
    Database(warehouse.spark, args.url).replace(table, warehouse.read(table))


@job("superseded", "name")
def _superseded(warehouse: Warehouse, _: RunContext, args: Namespace) -> None:
    """List the folders that a table no longer uses, for a retention job."""
    print("\n".join(warehouse.folder(args.name).superseded()))


@job("stream", "stream", "path", "--every", "--files-per-batch", *POLICY_ARGS)
def _stream(warehouse: Warehouse, _: RunContext, args: Namespace) -> None:
    """Run a streaming query over incoming Parquet responses (or log entries, for gate-alerts)."""
    source_table = QUALITY_CHECK_LOG if args.stream == "gate-alerts" else FEED_PAYLOADS
    source_df = stream_parquet(
        warehouse.spark, source_table, args.path, args.files_per_batch
    )
    stream = STREAMS[args.stream](warehouse, source_df, _build_quality_policy(args))
    stream.start(args.every, args.at).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    args = _build_parser().parse_args(argv)
    run_at = args.at or datetime.now(UTC)
    run = RunContext(args.run_id or f"manual__{run_at.isoformat()}", run_at)
    warehouse = Warehouse(
        spark or build_session(f"tillhouse-{args.job}"), args.warehouse
    )
    try:
        with scratch_owner():
            JOBS[args.job][0](warehouse, run, args)
    except gate.QualityGateError as error:
        print(f"gate failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (function, arguments) in JOBS.items():
        help_text = inspect.getdoc(function)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        subparser.add_argument("--run-id", help="repeat it to resume or replay a run")
        subparser.add_argument(
            "--at",
            type=_parse_timestamp,
            help="the run's time in ISO 8601; default now",
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _read_payloads(
    warehouse: Warehouse,
    run: RunContext,
    args: Namespace,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    spark = warehouse.spark
    if not getattr(args, "plain_files", False):
        return spark.read.schema(FEED_PAYLOADS.ddl).parquet(args.feed)
    return union_by_name(
        read_response_files(spark, f"{args.feed}/{e}", e, run.run_id) for e in entities
    )


def _build_quality_policy(args: Namespace) -> QualityPolicy:
    return QualityPolicy(
        sql_rules_folder=args.sql_rules, max_reject_rate=args.max_reject_rate
    )


def _enforce_gates(gate_results: Sequence[Row]) -> None:
    for result in sorted(gate_results):
        print(
            f"{result.target_table}: {result.verdict} ({result.total_rows} rows, "
            f"{result.blocking} blocking, {result.rejets} rejects, "
            f"{result.avertissements} warnings, reject rate {result.taux_rejet})"
        )
    gate.require_passed(gate_results)
