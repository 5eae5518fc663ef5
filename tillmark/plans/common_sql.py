"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def rounded_ratio(
    numerator: str, denominator: str, factor: int = 1, places: int = 2
) -> str:
    """Round ``factor * numerator / denominator`` half away from zero using integer arithmetic."""
    dividend, divisor = (
        f"(({expr})::DECIMAL(28,7) * 10000000)::HUGEINT"
        for expr in (numerator, denominator)
    )
    doubled = f"abs({dividend}) * {2 * factor * 10**places}"
    magnitude = f"({doubled} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = (
        f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(24,0)"
    )
    return f"({unscaled_value} * {10**-places:.{places}f})::DECIMAL(24,{places})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, yielding null if the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def parse_timestamp(text: str, *formats: str) -> str:
    """Parse a timestamp using the first format that round-trips to the same text."""
    candidates = [
        f"CASE WHEN strftime(try_strptime({text}, '{fmt}'), '{fmt}') = {text} "
        f"AND regexp_matches({text}, '[0-9]{{4}}') THEN try_strptime({text}, '{fmt}') END"
        for fmt in formats
    ]
    return f"coalesce({', '.join(candidates)})"


def rank_by_measure(table: str, key: str, measure: str = "revenue") -> str:
    """Rank rows by descending ``measure``, adding the running total, grand total and row count."""
    return f"""
        SELECT *, row_number() OVER best_first AS position,
               sum({measure}) OVER (best_first ROWS UNBOUNDED PRECEDING) AS running,
               sum({measure}) OVER () AS overall, count(*) OVER () AS keys
        FROM {table} WINDOW best_first AS (ORDER BY {measure} DESC, {key})"""


def abc_class(
    a_percent: int = 80, b_percent: int = 90, comparison_op: str = "<="
) -> str:
    """Assign an ABC class to each row of :func:`rank_by_measure`."""
    scaled_running_total = "sign(overall) * running * 100"
    return f"""CASE WHEN overall = 0 THEN 'C'
        WHEN {scaled_running_total} {comparison_op} {a_percent} * abs(overall) THEN 'A'
        WHEN {scaled_running_total} {comparison_op} {b_percent} * abs(overall) THEN 'B' ELSE 'C' END"""


def xyz_stats(table: str, key: str, month: str, amount: str) -> str:
    """Compute total revenue, statistics over non-zero months, and the XYZ class per key."""
    return f"""
        SELECT *, {safe_divide("std_revenue", "avg_revenue")} AS cv,
               CASE WHEN cv <= 0.3 THEN 'X' WHEN cv <= 0.7 THEN 'Y' ELSE 'Z' END AS xyz
        FROM (
            SELECT {key}, sum(revenue) AS revenue, count(traded)::INT AS months,
                   {safe_divide("sum(traded)", "count(traded)")} AS avg_revenue,
                   stddev_samp(traded) AS std_revenue
            FROM (
                SELECT {key}, coalesce(sum({amount}), 0) AS revenue,
                       CASE WHEN {month} IS NOT NULL THEN nullif(sum({amount}), 0) END AS traded
                FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}, {month})
            GROUP BY {key})"""


JOIN_DATE = parse_timestamp(
    "join_date", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%d-%m-%Y", "%Y/%m/%d"
)
PURCHASE_DATE = parse_timestamp(
    "purchase_date", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m-%d-%Y", "%d/%m/%Y"
)

_NUMBER = f"replace({strip_whitespace('amount')}, ',', '.')"
AMOUNT = f"""CASE
    WHEN regexp_full_match({_NUMBER}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast({_NUMBER} AS DECIMAL(18,3)) END"""
