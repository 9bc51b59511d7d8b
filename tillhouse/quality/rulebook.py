"""The 21 built-in data quality rules.

Rule names, severities and the French messages are stored in the audit log, and alerts and
dashboards match on them. A cart header's `total_products` is deliberately not compared with its
line count, because silver merges repeated lines for the same product.
"""

from tillhouse.quality import subjects
from tillhouse.quality.rules import BLOCKING, REJECT, WARNING, Rule, RuleSubject

PRODUCT_RULES = (
    Rule(
        "products_not_empty",
        BLOCKING,
        subjects.CATALOGUE,
        broken_when="products = 0",
        details="silver_products ne contient aucune ligne",
    ),
    Rule(
        "products_mandatory_not_blank",
        REJECT,
        subjects.PRODUCT,
        broken_when="trim(title) = '' OR trim(category) = ''",
        details="title={title}, category={category}",
    ),
    Rule(
        "products_sku_unique",
        REJECT,
        subjects.SKU,
        broken_when="products > 1",
        details="{products} produits partagent ce sku",
    ),
    Rule(
        "products_domain_valid",
        REJECT,
        subjects.PRODUCT,
        broken_when=(
            "price < 0 OR discount_percentage NOT BETWEEN 0 AND 100 "
            "OR rating NOT BETWEEN 0 AND 5 OR stock < 0 OR minimum_order_quantity <= 0"
        ),
        details=(
            "price={price}, discount={discount_percentage}, rating={rating}, "
            "stock={stock}, min_order={minimum_order_quantity}"
        ),
    ),
    Rule(
        "products_stock_status_coherent",
        REJECT,
        subjects.PRODUCT,
        broken_when=(
            "availability_status = 'Out of Stock' AND stock > 0 "
            "OR stock = 0 AND availability_status != 'Out of Stock'"
        ),
        details="availability_status={availability_status} mais stock={stock}",
    ),
    Rule(
        "products_updated_not_future",
        REJECT,
        subjects.PRODUCT,
        broken_when="source_updated_at > run_at",
        details="source_updated_at={source_updated_at}",
    ),
    Rule(
        "products_updated_after_created",
        REJECT,
        subjects.PRODUCT,
        broken_when="source_updated_at < source_created_at",
        details="created={source_created_at}, updated={source_updated_at}",
    ),
    Rule(
        "products_brand_completeness",
        WARNING,
        subjects.CATALOGUE,
        broken_when="unbranded > 0.30 * products",
        details="taux de brand nuls = {unbranded_pct} pourcent",
    ),
)

CART_RULES = (
    Rule(
        "carts_not_empty",
        BLOCKING,
        subjects.CART_TABLE,
        broken_when="carts = 0",
        details="silver_carts ne contient aucune ligne",
    ),
    Rule(
        "carts_amounts_non_negative",
        REJECT,
        subjects.CART,
        broken_when="total < 0 OR discounted_total < 0",
        details="total={total}, discounted_total={discounted_total}",
    ),
    Rule(
        "carts_discounted_le_total",
        REJECT,
        subjects.CART,
        broken_when="discounted_total > total",
        details="discounted_total={discounted_total} superieur a total={total}",
    ),
    Rule(
        "carts_counters_positive",
        REJECT,
        subjects.CART,
        broken_when="total_products <= 0 OR total_quantity <= 0",
        details="total_products={total_products}, total_quantity={total_quantity}",
    ),
    Rule(
        "carts_quantity_ge_products",
        REJECT,
        subjects.CART,
        broken_when="total_quantity < total_products",
        details="total_quantity={total_quantity} inferieur a total_products={total_products}",
    ),
)

ITEM_RULES = (
    Rule(
        "items_product_fk",
        REJECT,
        subjects.LINE_WITHOUT_PRODUCT,
        broken_when="true",
        details="product_id={product_id} absent de silver_products",
    ),
    Rule(
        "items_cart_fk",
        REJECT,
        subjects.LINE_WITH_HEADER,
        broken_when="header_user_id IS NULL",
        details="cart_id={cart_id} absent de silver_carts",
    ),
    Rule(
        "items_reconciliation",
        BLOCKING,
        subjects.CART_WITH_LINE_SUMS,
        broken_when="abs(gap) > 0.01",
        details="total en-tete={total}, somme des lignes={lines_total}, ecart={gap}",
    ),
    Rule(
        "items_quantity_matches_cart",
        BLOCKING,
        subjects.CART_WITH_LINE_SUMS,
        broken_when="total_quantity != lines_quantity",
        details="total_quantity en-tete={total_quantity}, somme des lignes={lines_quantity}",
    ),
    Rule(
        "items_domain_valid",
        REJECT,
        subjects.LINE,
        broken_when="quantity <= 0 OR unit_price < 0 OR discount_percentage NOT BETWEEN 0 AND 100",
        details=(
            "quantity={quantity}, unit_price={unit_price}, "
            "discount_percentage={discount_percentage}"
        ),
    ),
    Rule(
        "items_line_total_consistent",
        REJECT,
        subjects.LINE,
        broken_when="abs(line_total - expected_total) > 0.01",
        details="line_total={line_total}, attendu={expected_total}",
    ),
    Rule(
        "items_discounted_le_total",
        REJECT,
        subjects.LINE,
        broken_when="line_discounted_total > line_total",
        details="line_discounted_total={line_discounted_total} superieur a line_total={line_total}",
    ),
    Rule(
        "items_user_matches_cart",
        REJECT,
        subjects.LINE_WITH_HEADER,
        broken_when="user_id != header_user_id",
        details="user_id ligne={user_id}, user_id en-tete={header_user_id}",
    ),
)

RULES = (*PRODUCT_RULES, *CART_RULES, *ITEM_RULES)


def get_rules_for_subjects(*rule_subjects: RuleSubject) -> tuple[Rule, ...]:
    """Return the built-in rules that apply to the given subjects."""
    return tuple(rule for rule in RULES if rule.subject in rule_subjects)


def get_rules_by_name(*names: str) -> tuple[Rule, ...]:
    """Return the built-in rules with the given names, raising `KeyError` for an unknown name."""
    rules_by_name = {rule.name: rule for rule in RULES}
    return tuple(rules_by_name[name] for name in names)
