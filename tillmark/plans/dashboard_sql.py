"""DuckDB reference queries for the dashboard datasets."""

from tillmark.plans.common_sql import safe_divide

_AGE_BAND = "if(isfinite(age), floor(age / 10) * 10, NULL)::BIGINT"
_TOTAL_SPEND = "coalesce(sum(amount), 0)"

AGE_DISTRIBUTION = f"""
    SELECT {_AGE_BAND} AS age_band, count(*) AS user_count FROM shoppers GROUP BY age_band"""

PROFESSION_DISTRIBUTION = """
    SELECT profession, count(*) AS user_count,
           100 * count(*) / sum(count(*)) OVER () AS user_percent
    FROM shoppers GROUP BY profession"""

SIGNUP_TREND = """
    WITH joined AS (SELECT date_trunc('month', join_date) AS since FROM shoppers),
    calendar AS (
        SELECT unnest(generate_series(min(since), max(since), INTERVAL 1 MONTH)) AS first_day
        FROM joined)
    SELECT last_day(first_day) AS month_end, count(*) FILTER (since = first_day) AS new_users,
           count(*) AS total_users
    FROM calendar JOIN joined ON since <= first_day GROUP BY first_day"""

BUYER_KPIS = f"""
    SELECT count(DISTINCT s.id) AS total_users, count(DISTINCT user_id) AS active_users,
           100 * {safe_divide("active_users", "total_users")} AS buyer_percent,
           {safe_divide(_TOTAL_SPEND, "active_users")} AS spend_per_buyer
    FROM shoppers s LEFT JOIN purchases ON user_id = s.id"""

AGE_PROFESSION_SEGMENTS = f"""
    SELECT {_AGE_BAND} AS age_band, profession, count(DISTINCT s.id) AS user_count,
           count(DISTINCT user_id) AS buyers, {_TOTAL_SPEND} AS revenue
    FROM shoppers s LEFT JOIN purchases ON user_id = s.id GROUP BY 1, 2"""

PURCHASE_KPIS = f"""
    SELECT count(*) AS purchase_count, {_TOTAL_SPEND} AS total_amount, avg(amount) AS avg_amount
    FROM purchases WHERE year(purchase_date) = 2024"""

CATEGORY_DISTRIBUTION = f"""
    SELECT category, count(*) AS purchase_count,
           100 * count(*) / sum(count(*)) OVER () AS purchase_percent, {_TOTAL_SPEND} AS revenue,
           100 * {safe_divide(_TOTAL_SPEND, f"sum({_TOTAL_SPEND}) OVER ()")} AS revenue_percent
    FROM purchases GROUP BY category"""

TOP_BUYERS = f"""
    SELECT (row_number() OVER (ORDER BY {_TOTAL_SPEND} DESC, user_id))::INT AS position, user_id, name,
           {_TOTAL_SPEND} AS total_amount
    FROM shoppers s JOIN purchases ON user_id = s.id GROUP BY user_id, name QUALIFY position <= 3"""

HEADLINE_CARDS = f"""
    SELECT *, (SELECT {_TOTAL_SPEND} FROM purchases) AS total_amount,
           (SELECT avg(amount) FROM purchases) AS avg_amount
    FROM ({BUYER_KPIS})"""
