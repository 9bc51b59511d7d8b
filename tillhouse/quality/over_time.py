"""Apply the quality rules to silver's history, evaluating each row version once.

Rows in the three tables carry the span of runs in which they are valid (see `operators.spans`).
Rows are never deleted, and a line never arrives before its header.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.text import is_blank
from tillhouse.operators import spans
from tillhouse.operators.rows import can_broadcast, union_by_name
from tillhouse.quality import subjects
from tillhouse.quality.policy import QualityPolicy
from tillhouse.quality.rules import (
    Rule,
    RuleSubject,
    violates_any_rule,
    group_by_subject,
    find_violations,
)
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import saved
from tillhouse.tables import SilverTables


def violations(
    history: SilverTables, runs: Sequence[RunContext], policy: QualityPolicy
) -> DataFrame:
    """Return what `policy.violations` would find after each run. The runs share one timestamp.

    SQL rules and rules with custom subjects are evaluated separately on each run's snapshot.
    """
    now = runs[0].now
    views = _build_subject_views(history, len(runs)) | _build_line_views(
        history, policy.rules, now
    )
    rules_by_subject = group_by_subject(
        rule for rule in policy.rules if rule.subject in views
    )
    violation_dfs = [
        explode_by_run(
            find_violations(
                views[subject].withColumn("run_at", now), rules, spans.SPAN_COLUMNS
            ),
            runs,
        )
        for subject, rules in rules_by_subject.items()
    ]
    snapshot_policy = replace(
        policy, rules=[rule for rule in policy.rules if rule.subject not in views]
    )

    def check_snapshot(step: int, run: RunContext) -> DataFrame:
        return saved(
            snapshot_policy.violations(get_silver_snapshot(history, step, run), run)
        )

    if snapshot_policy.rules or snapshot_policy.sql_rules_folder:
        tasks = [
            partial(check_snapshot, *step_and_run) for step_and_run in enumerate(runs)
        ]
        violation_dfs += run_concurrently(history.products.sparkSession, *tasks)
    return union_by_name(violation_dfs).withColumn("checked_at", now)


def get_silver_snapshot(
    history: SilverTables, step: int, run: RunContext
) -> SilverTables:
    """Return a snapshot of the silver tables as of the end of the given run."""
    tables = history.by_name()
    return SilverTables(
        lambda table: spans.at(tables[table.name], step).withColumn(
            "transformed_at", run.now
        )
    )


def explode_by_run(df: DataFrame, runs: Sequence[RunContext]) -> DataFrame:
    """Explode each row into one row per `run_id` in its span."""
    run_id = lit([run.run_id for run in runs])[col("step")]
    return spans.explode_steps(df).withColumn("run_id", run_id).drop("step")


def compute_table_totals(
    df: DataFrame, end: int, tables: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Compute table-level sums as spans that cover every step, even before the table's first row.

    If `tables` is given, the sums are grouped by `target_table`.
    """
    full_span = df.sparkSession.sql(f"SELECT 0 AS since, {end} AS until")
    key = []
    if tables:
        key = ["target_table"]
        full_span = full_span.withColumn("target_table", explode(lit(list(tables))))
    values = df.select(
        *key,
        *spans.SPAN_COLUMNS,
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return spans.sum_over_spans(
        union_by_name([values, full_span]),
        key,
        {name: col(name) for name in measures},
        end,
    )


def with_known_since(history: SilverTables) -> DataFrame:
    """Add `known_since` to each line: the step from which its product is known, or null if never."""
    lines = history.items.join(
        history.stored(_find_late_arriving_products), "product_id", "left"
    )
    return lines.withColumn("known_since", expr("if(is_late, known_since, 0)")).drop(
        "is_late"
    )


def _find_late_arriving_products(history: SilverTables) -> DataFrame:
    """Find the products, typically few, that were not in the catalogue when first sold."""
    first_sold = history.items.groupBy("product_id").agg(
        F.min("since").alias("sold_since")
    )
    first_known = history.products.groupBy("product_id").agg(
        F.min("since").alias("known_since")
    )
    late_arrivals = first_sold.join(first_known, "product_id", "left").filter(
        "(known_since <= sold_since) IS NOT TRUE"
    )
    return late_arrivals.select("product_id", "known_since", lit(True).alias("is_late"))


def _build_line_views(
    history: SilverTables, rules: Sequence[Rule], now: Column
) -> dict[RuleSubject, DataFrame]:
    """Build the views for line-level rules and for lines while their product is unknown.

    A single scan finds the candidate violations for both, unless that would shuffle full line rows.
    """
    lines = history.items
    enriched_lines = with_known_since(history)
    unknown_until = least("until", "known_since")
    precedes_product = col("since") < unknown_until
    line_rules = [rule for rule in rules if rule.subject == subjects.LINE]
    if line_rules and can_broadcast(history.stored(_find_late_arriving_products)):
        rule_input = subjects.with_expected_total(enriched_lines).withColumn(
            "run_at", now
        )
        lines = enriched_lines = saved(
            rule_input.filter(violates_any_rule(line_rules) | precedes_product).select(
                *enriched_lines.columns
            )
        )
    return {
        subjects.LINE: subjects.with_expected_total(lines),
        subjects.LINE_WITHOUT_PRODUCT: enriched_lines.filter(
            precedes_product
        ).withColumn("until", unknown_until),
    }


def _build_subject_views(
    history: SilverTables, end: int
) -> dict[RuleSubject, DataFrame]:
    one = lit(1)
    unbranded = isnull("brand").cast("int")
    products_with_sku = history.products.filter(~is_blank(col("sku")))
    catalogue = compute_table_totals(
        history.products, end, products=one, unbranded=unbranded
    )
    header_users = history.carts.select(
        "cart_id", col("user_id").alias("header_user_id"), "since"
    )
    header_users = spans.versions(header_users, ["cart_id"], end)
    measures = {
        "lines_quantity": col("quantity").cast("bigint"),
        "lines_total": col("line_total"),
        "amounts": isnotnull("line_total").cast("int"),
    }
    line_sums = spans.sum_over_spans(
        history.items, ["cart_id"], measures, end
    ).withColumn(
        "lines_total", when(col("amounts") > 0, col("lines_total").cast(MONEY_TYPE))
    )
    reconciled = subjects.with_total_difference(
        spans.join(history.carts, line_sums, "cart_id")
    )
    return {
        subjects.PRODUCT: history.products,
        subjects.SKU: spans.sum_over_spans(
            products_with_sku, ["sku"], {"products": one}, end
        ),
        subjects.CATALOGUE: subjects.with_unbranded_pct(catalogue),
        subjects.CART: history.carts,
        subjects.CART_TABLE: compute_table_totals(history.carts, end, carts=one),
        subjects.LINE_WITH_HEADER: spans.join(history.items, header_users, "cart_id"),
        subjects.CART_WITH_LINE_SUMS: reconciled,
    }
