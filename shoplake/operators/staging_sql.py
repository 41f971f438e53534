"""DuckDB SQL for the staging models, used to test them against a second engine.

The raw tables are expected as views named after them (``raw_orders``...).
Each constant is a complete query; the ``*_CTE`` strings are reused by the
mart queries.  White space is the Unicode White_Space set, written as an RE2
class: ASCII controls 9 to 13, U+0085 and the separator categories.
"""

# Unicode White_Space as an RE2 character class.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim_ws(expr: str) -> str:
    """DuckDB expression stripping outer Unicode white space."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def half_away_cents(num_cents: str, den: str) -> str:
    """``num_cents / den`` rounded half away from zero, as an integer, NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL "
        f"ELSE sign({num_cents}) * ((2 * abs({num_cents}) + ({den})) // (2 * ({den}))) END)"
    )


def money_ratio(num: str, den: str) -> str:
    """Money ``num`` over count ``den`` rounded half away to cents, as DECIMAL(38,2)."""
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    q = half_away_cents(cents, f"CAST(({den}) AS HUGEINT)")
    return f"(CAST({q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)))::DECIMAL(38,2)"


def margin_pct(price: str, cost: str) -> str:
    """(price - cost) / price rounded to 9 places, x 100, rounded half away to 2 places."""
    d = f"CAST((({price}) - ({cost})) * 100 AS HUGEINT)"
    p = f"CAST(({price}) * 100 AS HUGEINT)"
    q9 = half_away_cents(f"({d}) * 1000000000", p)
    q2 = half_away_cents(q9, "100000")
    return f"(CAST({q2} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)))::DECIMAL(38,2)"


STG_CUSTOMERS_CTE = f"""
SELECT customer_id,
       {trim_ws('first_name')} AS first_name,
       {trim_ws('last_name')} AS last_name,
       lower({trim_ws('email')}) AS email,
       upper({trim_ws('country')}) AS country,
       signup_date
FROM @raw_customers@
"""

STG_PRODUCTS_CTE = f"""
SELECT product_id,
       {trim_ws('product_name')} AS product_name,
       {trim_ws('category')} AS category,
       price, cost,
       CAST(price - cost AS DECIMAL(38,2)) AS gross_margin_per_unit,
       {margin_pct('price', 'cost')} AS margin_percentage,
       created_at
FROM @raw_products@
"""

STG_ORDERS_CTE = f"""
SELECT order_id, customer_id,
       lower({trim_ws('order_status')}) AS order_status,
       order_timestamp,
       CAST(order_timestamp AS DATE) AS order_date
FROM @raw_orders@
"""

STG_ORDER_ITEMS_CTE = """
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(38,2)) AS line_total
FROM @raw_order_items@
"""

STG_PAYMENTS_CTE = f"""
SELECT payment_id, order_id,
       lower({trim_ws('payment_method')}) AS payment_method,
       amount AS payment_amount,
       lower({trim_ws('payment_status')}) AS payment_status,
       payment_timestamp,
       CAST(payment_timestamp AS DATE) AS payment_date
FROM @raw_payments@
"""

def _over(cte: str, names: dict[str, str]) -> str:
    """The CTE text with each ``@raw_table@`` placeholder replaced by a relation name."""
    for table, relation in names.items():
        cte = cte.replace(f"@{table}@", relation)
    return cte


RAW_RELATIONS = {t: t for t in ("raw_customers", "raw_products", "raw_orders",
                                "raw_order_items", "raw_payments")}


def staging_ctes(**relations: str) -> str:
    """The five staging CTEs, reading the raw relations named in ``relations`` (default the views)."""
    names = {**RAW_RELATIONS, **relations}
    return f"""
stg_customers AS ({_over(STG_CUSTOMERS_CTE, names)}),
stg_products AS ({_over(STG_PRODUCTS_CTE, names)}),
stg_orders AS ({_over(STG_ORDERS_CTE, names)}),
stg_order_items AS ({_over(STG_ORDER_ITEMS_CTE, names)}),
stg_payments AS ({_over(STG_PAYMENTS_CTE, names)})
"""


STAGING_CTES = staging_ctes()

STG_CUSTOMERS = _over(STG_CUSTOMERS_CTE, RAW_RELATIONS)
STG_PRODUCTS = _over(STG_PRODUCTS_CTE, RAW_RELATIONS)
STG_ORDERS = _over(STG_ORDERS_CTE, RAW_RELATIONS)
STG_ORDER_ITEMS = _over(STG_ORDER_ITEMS_CTE, RAW_RELATIONS)
STG_PAYMENTS = _over(STG_PAYMENTS_CTE, RAW_RELATIONS)
