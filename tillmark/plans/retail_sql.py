"""DuckDB SQL queries for the retail reports."""

from tillmark.plans.common_sql import (
    abc_class,
    safe_divide,
    rank_by_measure,
    rounded_ratio,
    xyz_stats,
)

_SALES_JOIN = "order_lines JOIN products USING (product_id)"
_LINE_AMOUNT = "price::DECIMAL(24,4) * quantity"
_UNITS = "coalesce(sum(quantity), 0)"
_REVENUE = f"coalesce(sum({_LINE_AMOUNT}), 0)"
_PROMO_UNITS = "coalesce(sum(quantity) FILTER (price < regular_price), 0)"

CATEGORY_REPORT = f"""
    SELECT level1 AS category, {_UNITS} AS units,
           row_number() OVER (ORDER BY {_UNITS} DESC, level1) = 1 AS is_best_seller,
           {_REVENUE} AS revenue,
           coalesce(sum((price - cost_price)::DECIMAL(24,4) * quantity), 0) AS margin,
           100 * {safe_divide("margin", "revenue")} AS margin_percent,
           {rounded_ratio(_PROMO_UNITS, _UNITS)} AS promo_share
    FROM {_SALES_JOIN} WHERE level1 IS NOT NULL GROUP BY level1"""

CATEGORY_UNITS = f"""
    SELECT category, units, (row_number() OVER (ORDER BY units DESC, category))::INT AS position
    FROM ({CATEGORY_REPORT})"""

CATEGORY_MARGIN = (
    f"SELECT category, revenue, margin, margin_percent FROM ({CATEGORY_REPORT})"
)

PROMO_SHARE = f"SELECT category, promo_share FROM ({CATEGORY_REPORT})"

SUBCATEGORY_UNITS = f"""
    SELECT level1 AS category, level2 AS subcategory, {_UNITS} AS units,
           (row_number() OVER (ORDER BY {_UNITS} DESC, level1, level2))::INT AS position
    FROM {_SALES_JOIN} WHERE level1 IS NOT NULL AND level2 IS NOT NULL GROUP BY level1, level2"""

PROMO_SPLIT = f"""
    SELECT if(price < regular_price, 'promo', 'non_promo') AS sale_kind, {_UNITS} AS units,
           100 * {safe_divide(_UNITS, f"sum({_UNITS}) OVER ()")} AS unit_percent
    FROM {_SALES_JOIN} WHERE level1 = 'Сыры' GROUP BY sale_kind"""

DAILY_RECEIPTS = f"""
    SELECT day, count(*) AS receipts, sum(paid) AS revenue,
           {rounded_ratio("sum(paid)", "count(*)")} AS avg_receipt
    FROM (
        SELECT accepted_at::DATE AS day, order_id, {_REVENUE} AS paid
        FROM order_lines WHERE order_id IS NOT NULL AND accepted_at IS NOT NULL GROUP BY ALL)
    GROUP BY day"""

AVERAGE_RECEIPT = f"""
    SELECT day, coalesce(receipts, 0) AS receipts, avg_receipt
    FROM (SELECT DATE '2022-01-13' AS day) LEFT JOIN ({DAILY_RECEIPTS}) USING (day)"""

SUBCATEGORY_ABC = f"""
    WITH totals AS (
        SELECT level2 AS subcategory, {_UNITS} AS units, {_REVENUE} AS revenue
        FROM {_SALES_JOIN} WHERE level2 IS NOT NULL GROUP BY level2),
    by_units AS (
        SELECT subcategory, {abc_class(80, 95, "<")} AS abc
        FROM ({rank_by_measure("totals", "subcategory", "units")})),
    by_revenue AS (
        SELECT subcategory, {abc_class(80, 95, "<")} AS abc
        FROM ({rank_by_measure("totals", "subcategory")}))
    SELECT totals.*, by_units.abc || ' ' || by_revenue.abc AS abc_combined
    FROM totals JOIN by_units USING (subcategory) JOIN by_revenue USING (subcategory)"""

PRODUCT_ABC_XYZ = f"""
    WITH spread AS ({xyz_stats("order_lines", "product_id", "month(accepted_at)", _LINE_AMOUNT)})
    SELECT product_id, revenue, {abc_class()} AS abc, cv, xyz
    FROM ({rank_by_measure("spread", "product_id")})"""

UNLISTED_PRODUCTS = """
    SELECT product_id, count(*) AS row_count,
           100 * count(*) OVER () / (SELECT count(DISTINCT product_id) FROM order_lines)
               AS orphan_percent
    FROM order_lines ANTI JOIN products USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id"""
