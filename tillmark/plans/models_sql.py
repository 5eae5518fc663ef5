"""DuckDB SQL queries for model inputs and univariate regressions."""

from tillmark.plans.models import FEATURES

LABEL_ABOVE_MEDIAN = """
    SELECT id, median_amount,
           coalesce(purchase_amount > median_amount AND NOT isnan(purchase_amount), false)::INT
               AS label
    FROM ml_users,
         (SELECT median(purchase_amount) AS median_amount
          FROM ml_users WHERE isfinite(purchase_amount))"""

_HAS_ALL_FEATURES = " AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES)
_Z_SCORES = ", ".join(
    f"""(if(isfinite({name}::DOUBLE), {name}, NULL) - (SELECT avg({name}) FROM train))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM train) AS {name}_z"""
    for name in FEATURES
)

STANDARD_SCALE = f"""
    WITH train AS (FROM ml_users WHERE is_active IS NOT NULL AND {_HAS_ALL_FEATURES})
    SELECT id, {_Z_SCORES} FROM ml_users"""

UNIVARIATE_FITS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS row_count,
               if(count(DISTINCT {name}) = 1, 0, regr_slope(purchase_amount, {name})) AS slope,
               avg(purchase_amount) - slope * avg({name}) AS intercept
        FROM ml_users WHERE isfinite({name}::DOUBLE) AND isfinite(purchase_amount)"""
    for name in FEATURES
)
