"""DuckDB SQL queries for ABC, XYZ and RFM segmentation."""

from tillmark.plans.common_sql import (
    AMOUNT,
    abc_class,
    safe_divide,
    rank_by_measure,
    xyz_stats,
)
from tillmark.plans.sheets_sql import CLEAN_PURCHASES, KNOWN_IDS

_RUNNING_SHARE = safe_divide("running", "overall")


def _revenue_by(key: str) -> str:
    return f"""(SELECT {key}, coalesce(sum(amount), 0) AS revenue
        FROM purchases WHERE {key} IS NOT NULL GROUP BY {key})"""


def buyer_metrics(
    purchases: str = "purchases", ids: str = "(SELECT id FROM shoppers)"
) -> str:
    """Build a query for each known buyer's last purchase date and RFM metrics."""
    return f"""
        SELECT user_id, max(purchase_date) AS last_purchase,
               (epoch_us(max(max(purchase_date)) OVER ()) - epoch_us(max(purchase_date)))
                   // 86400000000 AS recency,
               count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
        FROM {purchases} WHERE user_id IN {ids} GROUP BY user_id"""


def _tertile(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    low, high = (
        f"(SELECT {sorted_values}[(count(*) - 1) * {k} // 3 + 1] FROM buyers)"
        for k in (1, 2)
    )
    return (
        f"CASE WHEN {column} <= {low} THEN 1 WHEN {column} <= {high} THEN 2 ELSE 3 END"
    )


_MONTH_PIVOT_COLUMNS = ", ".join(
    f"coalesce(sum(amount) FILTER (month(purchase_date) = {month}), 0) AS m{month:02d}"
    for month in range(1, 13)
)

CATEGORY_MONTH_MATRIX = f"""
    SELECT category, {_MONTH_PIVOT_COLUMNS}
    FROM purchases WHERE category IS NOT NULL AND purchase_date IS NOT NULL GROUP BY category"""

PARETO_CURVE = f"""
    SELECT category, revenue, position::INT AS position, position / keys AS category_share,
           running AS running_revenue, {_RUNNING_SHARE} AS revenue_share
    FROM ({rank_by_measure(_revenue_by("category"), "category")})"""

_DATED_PURCHASES = "(FROM purchases WHERE purchase_date IS NOT NULL)"

XYZ_BY_CALENDAR_MONTH = f"""
    SELECT * EXCLUDE (revenue)
    FROM ({xyz_stats(_DATED_PURCHASES, "category", "date_trunc('month', purchase_date)", "amount")})"""

CATEGORY_CLASSES = f"""
    WITH spread AS ({xyz_stats("purchases", "category", "month(purchase_date)", "amount")})
    SELECT category, revenue, {_RUNNING_SHARE} AS running_share, {abc_class()} AS abc,
           avg_revenue, std_revenue, cv, xyz, abc || xyz AS abc_xyz
    FROM ({rank_by_measure("spread", "category")})"""

CLASS_SHARES = f"""
    SELECT scheme, class_code, count(*) AS categories,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS category_percent
    FROM (SELECT abc, xyz, abc_xyz FROM ({CATEGORY_CLASSES}))
         UNPIVOT (class_code FOR scheme IN (abc, xyz, abc_xyz))
    GROUP BY scheme, class_code"""

BUYER_ABC = f"""
    SELECT user_id, revenue, position, position / keys AS buyer_share,
           {_RUNNING_SHARE} AS running_share, {abc_class()} AS abc
    FROM ({rank_by_measure(_revenue_by("user_id"), "user_id")})"""

SHEET_CATEGORY_ABC = f"""
    WITH totals AS (
        SELECT category, coalesce(sum(amount), 0) AS revenue,
               count(*) FILTER (id IN (SELECT id FROM purchases_raw WHERE {AMOUNT} IS NULL))
                   AS filled_amounts
        FROM (SELECT DISTINCT * FROM ({CLEAN_PURCHASES})) GROUP BY category)
    SELECT category, revenue, filled_amounts, {_RUNNING_SHARE} AS running_share,
           {abc_class()} AS abc
    FROM ({rank_by_measure("totals", "category")})"""

RFM_METRICS = f"SELECT * EXCLUDE (last_purchase) FROM ({buyer_metrics()})"

SHEET_RFM_METRICS = f"""
    WITH cleaned AS (SELECT DISTINCT * FROM ({CLEAN_PURCHASES}))
    SELECT * EXCLUDE (last_purchase) FROM ({buyer_metrics("cleaned", KNOWN_IDS)})"""

SCORED_BUYERS = f"""
    WITH buyers AS (
        SELECT *, row_number() OVER (ORDER BY frequency, user_id) AS place
        FROM ({RFM_METRICS}) WHERE recency IS NOT NULL),
    scored AS (
        SELECT * EXCLUDE (place), 4 - {_tertile("recency")} AS r, {_tertile("place")} AS f,
               {_tertile("monetary")} AS m
        FROM buyers)
    SELECT *, concat(r, f, m) AS rfm,
           CASE WHEN rfm = '333' THEN 'best' WHEN rfm = '111' THEN 'lapsed'
                WHEN rfm IN ('233', '332', '211') THEN 'promising'
                WHEN rfm IN ('133', '313', '231') THEN 'rare_valuable' ELSE 'other' END
               AS action_group
    FROM scored"""

RFM_DISTRIBUTION = f"""
    SELECT rfm, count(*) AS buyers,
           (row_number() OVER (ORDER BY count(*) DESC, rfm))::INT AS position
    FROM ({SCORED_BUYERS}) GROUP BY rfm"""

RFM_GROUPS = f"""
    SELECT action_group, count(*) AS buyers, sum(monetary) AS revenue, avg(recency) AS avg_recency,
           avg(frequency) AS avg_frequency
    FROM ({SCORED_BUYERS}) GROUP BY action_group"""
