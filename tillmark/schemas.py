"""DDL schemas for the input tables. All timestamps are wall-clock times without a time zone."""

PLATFORM_USERS = (
    "id bigint, username string, first_name string, last_name string, is_active int, "
    "date_joined timestamp_ntz, email string, referal_user bigint, company_id bigint, tier int, "
    "score bigint"
)
USER_ENTRIES = "id bigint, entry_at timestamp_ntz, page_id bigint, user_id bigint"
MARKETING_METRICS = (
    "id bigint, user_id bigint, impressions bigint, clicks bigint, leads bigint, "
    "valid_leads bigint, purchases bigint, spent decimal(18,2), revenue decimal(18,2), "
    "time_on_site_sec bigint, pages_per_session decimal(9,2), bounce_rate_percent decimal(5,2)"
)
PRODUCTS = "product_id bigint, level1 string, level2 string, name string"
ORDER_LINES = (
    "order_id bigint, accepted_at timestamp_ntz, product_id bigint, quantity decimal(12,3), "
    "regular_price decimal(14,4), price decimal(14,4), cost_price decimal(14,4)"
)
SHOPPERS = "id bigint, name string, age double, city string, profession string, join_date timestamp_ntz"
PURCHASES = "id bigint, user_id bigint, purchase_date timestamp_ntz, amount decimal(18,3), category string"
SHOPPERS_RAW = "id bigint, name string, age double, city string, profession string, join_date string"
PURCHASES_RAW = (
    "id bigint, user_id bigint, purchase_date string, amount string, category string"
)
ATTEMPTS_RAW = (
    "user_id string, is_correct double, attempt_type string, created_at string, "
    "passback_params string, pulled_at timestamp_ntz"
)
FORECAST_RAW = (
    "location_id bigint, lat double, lon double, fetched_at timestamp_ntz, http_status int, "
    "body string"
)
ML_USERS = (
    "id bigint, age int, income int, purchases_cnt int, time_on_site double, "
    "purchase_amount double, is_active int"
)

TABLES = {
    "platform_users": PLATFORM_USERS,
    "user_entries": USER_ENTRIES,
    "marketing_metrics": MARKETING_METRICS,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "shoppers_raw": SHOPPERS_RAW,
    "purchases_raw": PURCHASES_RAW,
    "attempts_raw": ATTEMPTS_RAW,
    "forecast_raw": FORECAST_RAW,
    "ml_users": ML_USERS,
}
