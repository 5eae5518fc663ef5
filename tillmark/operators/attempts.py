"""Flattening, quality checks and daily metrics for a grading service's runs and submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dict_literals import extract_dict_columns
from tillmark.functions.sketches import distinct_sketch
from tillmark.functions.times import month_start, parse_event_time
from tillmark.operators import quality
from tillmark.operators.ordering import assign_row_ids

# Valid attempt types and grades. A grade may also be null.
ATTEMPT_TYPES = ("submit", "run", "test")
GRADES = (0.0, 1.0)

# The service provides no attempt id, so these columns form the natural key.
ATTEMPT_KEY = ("created_at", "user_id", "attempt_type", "lis_result_sourcedid")

# Version precedence: latest pull, then highest grade (null sorts lowest, NaN highest).
ATTEMPT_VERSION = ("pulled_at", "is_correct")

# Attempt fields and their types. Any of them may come from the launch parameters.
_FIELDS = {
    "user_id": "string",
    "oauth_consumer_key": "string",
    "lis_result_sourcedid": "string",
    "lis_outcome_service_url": "string",
    "is_correct": "double",
    "attempt_type": "string",
    "created_at": "string",
}
_DELIVERY_ORDER = (
    "pulled_at",
    "created_at",
    "user_id",
    "attempt_type",
    "is_correct",
    "passback_params",
)


def parse_created_at(raw: DataFrame) -> DataFrame:
    """Parse ``created_at`` (null if unparseable), keeping the original as ``created_text``."""
    columns = {
        "created_text": F.col("created_at"),
        "created_at": parse_event_time("created_at"),
    }
    return raw.withColumns(columns)


def flatten(raw: DataFrame) -> DataFrame:
    """Extract the launch parameters into columns, then apply :func:`parse_created_at`."""
    extracted = extract_dict_columns(raw, "passback_params", _FIELDS)
    return parse_created_at(extracted.select(*_FIELDS, "pulled_at"))


def with_attempt_ids(flat: DataFrame) -> DataFrame:
    """Prepend a surrogate key ``id`` to flattened rows. It is stable across loads."""
    # Length-prefix each part so that distinct keys never concatenate to the same string.
    parts = (
        f"coalesce(octet_length(string({c})) || ':' || string({c}), '-')"
        for c in ATTEMPT_KEY
    )
    return flat.selectExpr(f"sha2({' || '.join(parts)}, 256) AS id", "*")


def assign_delivery_ids(raw: DataFrame) -> DataFrame:
    """Assign consecutive ids from 0 to raw records, ordered by pull time and then by content."""
    order = [F.asc_nulls_last(name) for name in _DELIVERY_ORDER]
    return assign_row_ids(raw.select(*_DELIVERY_ORDER), order)


def _day() -> Column:
    return F.col("created_at").cast("date").alias("day")


def _drop_undated(daily: DataFrame) -> DataFrame:
    # Filter on the aggregate to prevent predicate pushdown, which would parse timestamps twice.
    return daily.filter(F.col("attempts") > 0)


def daily_metrics(attempts: DataFrame) -> DataFrame:
    """Count attempts, successes and exact distinct users per day, excluding null timestamps."""
    per_user = attempts.groupBy(_day(), "user_id").agg(
        F.count("created_at").alias("attempts"),
        F.count_if(F.col("is_correct") == 1).alias("successes"),
    )
    return (
        _drop_undated(per_user)
        .groupBy("day")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("successes").alias("successes"),
            F.count("user_id").alias("unique_users"),
        )
    )


def approx_active_users(attempts: DataFrame) -> DataFrame:
    """Count attempts and approximate distinct users per day and per month.

    Only daily HyperLogLog sketches are shuffled; monthly estimates come from their union.
    """
    daily = attempts.groupBy(_day()).agg(
        F.count("created_at").alias("attempts"),
        F.expr(distinct_sketch("user_id")).alias("users"),
    )
    periods = F.create_map(F.lit("day"), "day", F.lit("month"), month_start("day"))
    return (
        _drop_undated(daily)
        .select(F.explode(periods).alias("grain", "period_start"), "attempts", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def _digest_columns(prefix: str, columns: Sequence[str]) -> dict[str, Column]:
    # Two numeric columns are smaller than a struct, both in memory and in a shuffle.
    digest = quality.row_digest(columns)
    return {f"{prefix}_1": digest["col1"], f"{prefix}_2": digest["col2"]}


def check_deliveries(
    deliveries: DataFrame,
    key: Sequence[str],
    per: Sequence[str] = (),
    key_count: int | None = None,
) -> DataFrame:
    """Report row count, duplicates, key uniqueness, invalid values and future rows by ``per``.

    ``created_at`` may be a string or a timestamp. It is in the future if it is after the row's
    ``pulled_at``. Pass the number of distinct keys as ``key_count``, if known, to avoid a shuffle.
    """
    if per and key_count is not None:
        raise ValueError(
            "key_count is of all the deliveries, so it cannot be given with per"
        )
    is_string = dict(deliveries.dtypes)["created_at"] == "string"
    event_time = parse_event_time("created_at") if is_string else F.col("created_at")
    checks = {
        "invalid_types": quality.is_outside_domain(
            "attempt_type", ATTEMPT_TYPES, allow_null=False
        ),
        "invalid_grades": quality.is_outside_domain(
            "is_correct", GRADES, allow_null=True
        ),
        "unreadable_times": F.expr("time IS NULL"),
        "future_rows": F.expr("time > pulled_at"),
    }
    # Hash the key and the row to avoid shuffling long strings.
    digests = _digest_columns("row", deliveries.columns)
    if key_count is None:
        digests |= _digest_columns("key", key)
    key_count_sql = "count(DISTINCT key_1, key_2)" if key_count is None else key_count
    hashed = quality.nan_to_null(deliveries.withColumns(digests)).withColumn(
        "time", event_time
    )
    # Only the digests need comparing across tasks. Each record's check results and timestamp go in
    # a second row without digests, so they can be aggregated map-side before the shuffle.
    exploded = hashed.withColumns(checks).withColumn(
        "is_digest", F.explode(F.lit([True, False]))
    )
    projected = exploded.select(
        *per,
        *(
            F.expr(f"if(is_digest, NULL, {name}) AS {name}")
            for name in [*checks, "time"]
        ),
        *(F.expr(f"if(is_digest, {name}, NULL) AS {name}") for name in digests),
    )
    occurrences = quality.count_row_occurrences(projected, greatest=["time"])
    row_count_sql = "coalesce(sum(if(row_1 IS NOT NULL, copies, 0)), 0)"
    return occurrences.groupBy(*per).agg(
        F.expr(f"{row_count_sql} AS row_count"),
        F.expr(
            "coalesce(sum(if(row_1 IS NOT NULL, copies - 1, 0)), 0) AS duplicate_rows"
        ),
        F.expr(f"{row_count_sql} = {key_count_sql} AS key_unique"),
        *(
            F.expr(f"coalesce(sum(if({name}, copies, 0)), 0) AS {name}")
            for name in checks
        ),
        F.expr("max(time) AS max_created_at"),
    )


def find_domain_violations(raw: DataFrame) -> DataFrame:
    """Count the rows for each invalid attempt type (``bad_type``) and grade (``bad_grade``)."""
    domains = {"attempt_type": (ATTEMPT_TYPES, False), "is_correct": (GRADES, True)}
    invalid = quality.check_domains(raw, domains)
    return invalid.toDF("column_name", "bad_type", "bad_grade", "row_count")
