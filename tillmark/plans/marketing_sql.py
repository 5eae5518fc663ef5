"""DuckDB reference queries for the marketing reports."""

from tillmark.plans.common_sql import rounded_ratio

_ACCOUNTS = """
    accounts AS (
        SELECT id AS user_id, date_trunc('month', date_joined)::DATE AS cohort_month,
               strftime(date_joined, '%Y-%m') AS cohort
        FROM platform_users WHERE id >= 94 AND is_active = 1),
    records AS (SELECT * FROM marketing_metrics JOIN accounts USING (user_id))"""

_SEGMENT = """
    CASE WHEN sum(clicks) <= 290 THEN 'low' WHEN sum(clicks) <= 535 THEN 'medium' ELSE 'high' END"""

_AOV_ROI_COLUMNS = f"""
    CASE WHEN sum(purchases) = 0 THEN 0 ELSE {rounded_ratio("sum(revenue)", "sum(purchases)")} END AS aov,
    CASE WHEN sum(spent) = 0 THEN 0 ELSE {rounded_ratio("sum(revenue)", "sum(spent)")} END AS roi"""

USER_MARKETING_TOTALS = f"""
    WITH {_ACCOUNTS}
    SELECT user_id, sum(impressions)::BIGINT AS total_impressions,
           sum(clicks)::BIGINT AS total_clicks, sum(leads)::BIGINT AS total_leads,
           sum(purchases)::BIGINT AS total_purchases,
           sum(spent) AS total_spent, sum(revenue) AS total_revenue
    FROM records GROUP BY user_id"""

COHORT_CONVERSIONS = f"""
    WITH {_ACCOUNTS}
    SELECT cohort,
           {rounded_ratio("sum(clicks)", "sum(impressions)", 100)} AS ctr,
           {rounded_ratio("sum(leads)", "sum(clicks)", 100)} AS cr1,
           {rounded_ratio("sum(purchases)", "sum(clicks)", 100)} AS purchases_per_click,
           {rounded_ratio("sum(valid_leads)", "sum(leads)", 100)} AS vcr,
           {rounded_ratio("sum(purchases)", "sum(leads)", 100)} AS purchases_per_lead,
           {rounded_ratio("sum(valid_leads)", "sum(clicks)", 100)} AS valid_leads_per_click,
           {rounded_ratio("sum(purchases)", "sum(valid_leads)", 100)} AS cr2
    FROM records GROUP BY cohort"""

COHORT_ENGAGEMENT = f"""
    WITH {_ACCOUNTS}, means AS (
        SELECT cohort,
               {rounded_ratio("sum(time_on_site_sec)", "count(time_on_site_sec)", places=0)}::BIGINT AS s,
               {rounded_ratio("sum(pages_per_session)", "count(pages_per_session)")} AS pages,
               {rounded_ratio("sum(bounce_rate_percent)", "count(bounce_rate_percent)")} AS bounces
        FROM records GROUP BY cohort)
    SELECT cohort,
           printf('%s%02d:%02d:%02d', if(s < 0, '-', ''), abs(s) // 3600, abs(s) // 60 % 60,
                  abs(s) % 60) AS avg_time_on_site,
           pages::DECIMAL(9,2) AS avg_pages_per_session, bounces::DECIMAL(5,2) AS avg_bounce_rate
    FROM means"""

COHORT_SESSIONS = f"""
    WITH {_ACCOUNTS}
    SELECT cohort, count(*) AS total_sessions, count(DISTINCT user_id) AS unique_users,
           {rounded_ratio("count(*)", "count(DISTINCT user_id)")} AS avg_sessions_per_user
    FROM user_entries JOIN accounts USING (user_id) GROUP BY cohort"""

CLICK_SEGMENTS = f"""
    SELECT user_id, sum(clicks)::BIGINT AS total_clicks,
           (ntile(4) OVER (ORDER BY sum(clicks) NULLS LAST, user_id NULLS LAST))::INT
               AS click_quartile,
           {_SEGMENT} AS segment
    FROM marketing_metrics GROUP BY user_id"""

SEGMENT_AOV_ROI = f"""
    WITH {_ACCOUNTS}, per_account AS (
        SELECT cohort, {_SEGMENT} AS segment, sum(purchases) AS purchases, sum(spent) AS spent,
               sum(revenue) AS revenue
        FROM records GROUP BY user_id, cohort)
    SELECT cohort, segment, count(*) AS user_count, sum(purchases)::BIGINT AS total_purchases,
           sum(spent) AS total_spent, sum(revenue) AS total_revenue, {_AOV_ROI_COLUMNS}
    FROM per_account GROUP BY cohort, segment"""

COHORT_SEGMENT_COUNTS = f"SELECT cohort, segment, user_count FROM ({SEGMENT_AOV_ROI})"

COHORT_RETENTION = f"""
    WITH {_ACCOUNTS},
    sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM accounts),
    visits AS (
        SELECT DISTINCT sized.*, date_trunc('month', entry_at)::DATE AS activity_month
        FROM user_entries JOIN sized USING (user_id) WHERE entry_at >= cohort_month)
    SELECT cohort_month, activity_month, count(*) AS active_users, cohort_size,
           {rounded_ratio("count(*)", "cohort_size", 100)}::DECIMAL(5,2) AS retention_percent
    FROM visits GROUP BY cohort_month, activity_month, cohort_size
    UNION
    SELECT cohort_month, NULL, 0, cohort_size, 0::DECIMAL(5,2)
    FROM sized ANTI JOIN visits USING (user_id)"""

ACTIVE_USER_SHARE = f"""
    SELECT if(is_active = 1, 'active', 'inactive') AS status, count(*) AS user_count,
           {rounded_ratio("count(*)", "sum(count(*)) OVER ()", 100)}::DECIMAL(5,2) AS user_percent
    FROM platform_users WHERE id >= 94 GROUP BY status"""

NEW_USERS_BY_MONTH = """
    SELECT date_trunc('month', date_joined)::DATE AS join_month, count(*) AS new_users
    FROM platform_users WHERE id >= 94 GROUP BY join_month"""

AOV_ROI = f"SELECT {_AOV_ROI_COLUMNS} FROM marketing_metrics"

COHORT_SCORECARD = f"""
    WITH returning_users AS (
        SELECT DISTINCT u.id FROM platform_users u JOIN user_entries e ON e.user_id = u.id
        WHERE is_active = 1 AND date_diff('month', date_joined, entry_at) = 1),
    cohorts AS (
        SELECT strftime(date_joined, '%Y-%m') AS cohort, count(*) AS new_users,
               count(*) FILTER (is_active = 1) AS active_accounts,
               count(*) FILTER (id IN (FROM returning_users)) AS returned
        FROM platform_users WHERE id >= 94 GROUP BY cohort)
    SELECT c.cohort, new_users, active_accounts, ctr, cr1, cr2,
           coalesce(total_sessions, 0) AS total_sessions,
           if(c.cohort IS NULL, NULL, {rounded_ratio("returned", "active_accounts", 100)})::DECIMAL(5,2)
               AS next_month_retention
    FROM cohorts c
    LEFT JOIN ({COHORT_CONVERSIONS}) f ON f.cohort IS NOT DISTINCT FROM c.cohort
    LEFT JOIN ({COHORT_SESSIONS}) s ON s.cohort IS NOT DISTINCT FROM c.cohort"""
