"""DuckDB SQL for cleaning and loading the raw spreadsheet data."""

from tillmark.operators.cleaning import PROFESSIONS
from tillmark.plans.common_sql import (
    AMOUNT,
    JOIN_DATE,
    PURCHASE_DATE,
    parse_timestamp,
    strip_whitespace,
)
from tillmark.plans.sheets import PROFESSION_TYPOS
from tillmark.schemas import TABLES

KNOWN_IDS = "(SELECT id FROM shoppers UNION SELECT id FROM shoppers_raw)"

SHEET_COLUMNS = [
    (table, *column.split())
    for table in ("shoppers_raw", "purchases_raw")
    for column in TABLES[table].split(", ")
]

_VALIDATED_DATE = (
    "if(parsed <> DATE '1970-01-01' AND parsed <= DATE '2025-07-01', parsed, NULL)"
)

_FUZZY_MATCH_CASES = " ".join(
    f"WHEN upper(profession) LIKE '{profession[:i]}_{profession[i + 1 :]}' THEN '{profession}'"
    for profession in PROFESSIONS
    for i in range(len(profession))
)

CLEAN_SHOPPERS = f"""
    WITH typed AS (
        SELECT *, if(trunc(age) BETWEEN 0 AND 100, abs(trunc(age)), NULL) AS years,
               {JOIN_DATE} AS parsed, {_VALIDATED_DATE} AS joined
        FROM shoppers_raw)
    SELECT id, coalesce({strip_whitespace("name")}, 'Unknown') AS name,
           coalesce(years, (SELECT median(years) FROM typed)) AS age, upper(city) AS city,
           CASE {_FUZZY_MATCH_CASES} ELSE coalesce(upper(profession), 'UNKNOWN PROFESSION') END
               AS profession,
           coalesce(joined, (SELECT median(joined) FROM typed)) AS join_date
    FROM typed"""

CLEAN_PURCHASES = f"""
    WITH typed AS (
        SELECT *, {AMOUNT} AS paid, {PURCHASE_DATE} AS parsed, {_VALIDATED_DATE} AS bought
        FROM purchases_raw)
    SELECT id, user_id, coalesce(bought, (SELECT median(bought) FROM typed)) AS purchase_date,
           coalesce(paid, (SELECT round(median(paid::DECIMAL(24,4)), 3) FROM typed))::DECIMAL(18,3)
               AS amount,
           coalesce(upper(category), 'UNKNOWN CATEGORY') AS category
    FROM typed"""

PARSE_MIXED_DATES = f"""
    SELECT id, purchase_date AS date_text, coalesce(year_first, month_first, day_first) AS parsed,
           coalesce(month_first <> day_first, false) AS ambiguous
    FROM (
        SELECT *,
               {parse_timestamp("purchase_date", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y/%m/%d")}
                   AS year_first,
               {parse_timestamp("purchase_date", "%m-%d-%Y", "%m/%d/%Y")} AS month_first,
               {parse_timestamp("purchase_date", "%d-%m-%Y", "%d/%m/%Y")} AS day_first
        FROM purchases_raw)"""

_TYPOS = ", ".join(
    f"{(typo, profession)}"
    for profession, typos in PROFESSION_TYPOS.items()
    for typo in typos
)

FIX_TYPOS = f"""
    SELECT id, coalesce(meant, upper(profession)) AS profession, meant IS NOT NULL AS corrected
    FROM shoppers_raw
    LEFT JOIN (VALUES {_TYPOS}) typos(wrong, meant) ON wrong = upper(profession)"""

EXPORT_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{"users" if table == "shoppers_raw" else "purchases"}' AS dataset,
               '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               {f"coalesce(sum(length({column})), 0)" if dtype == "string" else "NULL"}::BIGINT
                   AS char_count
        FROM {table}""" for table, column, dtype in SHEET_COLUMNS
)

MERGED_SHOPPERS = f"""
    FROM ({CLEAN_SHOPPERS}) UNION FROM shoppers WHERE id NOT IN (SELECT id FROM shoppers_raw)"""

_ACCEPTED = f"(user_id IS NULL OR user_id IN {KNOWN_IDS})"

MERGED_PURCHASES = f"""
    WITH accepted AS (FROM ({CLEAN_PURCHASES}) WHERE {_ACCEPTED})
    FROM accepted UNION FROM purchases WHERE id NOT IN (SELECT id FROM accepted)"""

LOAD_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
               count(*) - count(DISTINCT id) AS repeats,
               count(DISTINCT id) FILTER (NOT accepted) AS rejected,
               count(DISTINCT id) FILTER (accepted AND NOT known) AS inserted,
               count(DISTINCT id) FILTER (accepted AND known) AS updated,
               inserted + (SELECT count(*) FROM {table}) AS rows_after
        FROM (
            SELECT id, {accept_condition} AS accepted, id IN (SELECT id FROM {table}) AS known
            FROM {table}_raw)"""
    for table, accept_condition in (("shoppers", "true"), ("purchases", _ACCEPTED))
)

_SHEET_PURCHASES = """
    SELECT id, sheet.user_id,
           CASE WHEN sheet.user_id IS NULL THEN 'loaded'
                WHEN sheet.user_id IN (SELECT id FROM shoppers) THEN 'loaded'
                WHEN sheet.user_id IN (SELECT id FROM shoppers_raw) THEN 'released'
                ELSE 'held' END AS status,
           stored.id IS NOT NULL AS was_stored, stored.user_id AS earlier_user_id
    FROM (SELECT DISTINCT id, user_id FROM purchases_raw) sheet
    LEFT JOIN purchases stored USING (id)"""

PURCHASE_LOAD_STATUSES = f"""
    SELECT id, user_id, status, status != 'held' OR was_stored AS is_stored,
           if(status = 'held', earlier_user_id, user_id) AS stored_user_id
    FROM ({_SHEET_PURCHASES})"""
