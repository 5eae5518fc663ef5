"""DuckDB SQL queries for profiling the raw tables."""

from tillmark.plans.common_sql import AMOUNT, JOIN_DATE, PURCHASE_DATE
from tillmark.plans.sheets_sql import KNOWN_IDS, SHEET_COLUMNS

_AGES = "(SELECT age AS x FROM shoppers_raw WHERE isfinite(age))"
_QUARTILES = """quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3"""

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
        FROM {subquery}"""
    for name, subquery in (
        ("age", _AGES),
        ("amount", "(SELECT amount::DOUBLE AS x FROM purchases)"),
    )
)

AGE_BOX_STATS = f"""
    WITH box AS (
        SELECT {_QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM {_AGES})
    SELECT q1, median, q3,
           least(q1, min(x) FILTER (x >= low)) AS whisker_low,
           greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
           count(*) FILTER (x < low) AS outliers_low, count(*) FILTER (x > high) AS outliers_high
    FROM box LEFT JOIN {_AGES} ON true GROUP BY q1, median, q3"""

NUMERIC_HISTOGRAMS = " UNION ALL ".join(
    f"""(WITH used AS (
            SELECT (x::DECIMAL(24,6) * 1000000)::HUGEINT AS x FROM {subquery} WHERE x IS NOT NULL),
        span AS (
            SELECT min(x) - if(min(x) = max(x), 500000, 0) AS low,
                   if(min(x) = max(x), 1000000, max(x) - min(x)) AS width
            FROM used HAVING count(*) > 0),
        binned AS (SELECT least((x - low) * {bins} // width, {bins - 1}) AS bin FROM used, span)
        SELECT '{name}' AS column_name, i::INT AS bin,
               (low * {bins} + width * i) / {bins}e6 AS lower_edge,
               (low * {bins} + width * (i + 1)) / {bins}e6 AS upper_edge,
               (SELECT count(*) FROM binned WHERE binned.bin = i) AS value_count
        FROM span, range({bins}) numbers(i))"""
    for name, subquery, bins in (
        ("age", _AGES, 30),
        ("amount", f"(SELECT {AMOUNT} AS x FROM purchases_raw)", 50),
    )
)

TOP_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               (row_number() OVER (ORDER BY count(*) DESC, lower({name}) NULLS LAST))::INT
                   AS position,
               lower({name}) AS value, count(*) AS row_count
        FROM {table} GROUP BY lower({name}) QUALIFY position <= 10"""
    for table, name, _ in SHEET_COLUMNS
    if name in ("city", "profession", "category")
)

VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count,
               100 * count(*) / (SELECT count(*) FROM {table}) AS row_percent
        FROM {table} GROUP BY {name}"""
    for table, name, _ in SHEET_COLUMNS
    if name in ("profession", "category")
)

MONTHLY_PURCHASE_COUNTS = f"""
    WITH dated AS (SELECT date_trunc('month', {PURCHASE_DATE}) AS bought FROM purchases_raw),
    calendar AS (
        SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 MONTH)) AS first_day
        FROM dated)
    SELECT last_day(first_day) AS month_end, count(bought) AS purchase_count
    FROM calendar LEFT JOIN dated ON bought = first_day GROUP BY first_day"""

ORPHAN_BUYERS = f"""
    SELECT user_id, count(*) AS purchase_rows,
           100 * count(*) OVER () / (SELECT count(DISTINCT user_id) FROM purchases_raw)
               AS orphan_percent
    FROM purchases_raw WHERE user_id IS NOT NULL AND user_id NOT IN {KNOWN_IDS} GROUP BY user_id"""

SHEET_KEY_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
               count(*) - count(DISTINCT id) AS surplus_rows, surplus_rows = 0 AS key_unique
        FROM (SELECT id, count(*) OVER (PARTITION BY id) AS copies FROM {table})"""
    for table in ("shoppers_raw", "purchases_raw")
)

NEGATIVE_AMOUNTS = f"""
    SELECT id, user_id, amount AS amount_text, paid AS amount, count(*) OVER () AS negative_count
    FROM (SELECT *, {AMOUNT} AS paid FROM purchases_raw) WHERE paid < 0"""

FUTURE_DATES = f"""
    FROM (
        SELECT 'shoppers_raw' AS table_name, id, join_date AS date_text, {JOIN_DATE} AS dated_at
        FROM shoppers_raw
        UNION SELECT 'purchases_raw', id, purchase_date, {PURCHASE_DATE} FROM purchases_raw)
    WHERE dated_at > TIMESTAMP '2025-07-01'"""

_TABLES_WITHOUT_NAN = {
    "shoppers_raw": "(SELECT * REPLACE (if(isnan(age), NULL, age) AS age) FROM shoppers_raw)",
    "purchases_raw": "purchases_raw",
}

SHEET_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS row_count,
               {sum(column[0] == table for column in SHEET_COLUMNS)} AS column_count,
               count(*) - count({name}) AS missing, count(DISTINCT {name}) AS distinct_values,
               count(*) - count(DISTINCT sheet) AS duplicate_rows
        FROM {_TABLES_WITHOUT_NAN[table]} sheet"""
    for table, name, data_type in SHEET_COLUMNS
)
