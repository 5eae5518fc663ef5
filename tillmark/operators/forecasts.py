"""Parse weather service responses into forecast steps. A bad response never affects the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.times import format_duration, from_epoch, seconds_since_midnight
from tillmark.operators.upsert import get_latest_versions

STEP_SCHEMA = (
    "struct<dt: bigint, main: struct<temp: double>, wind: struct<speed: double>>"
)

# Deduplication key and version ordering for forecast steps.
STEP_KEY = ("forecast_at", "location_id")
STEP_VERSION = ("fetched_at", "temp", "speed_wind_s")

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'rejected')"""

# A mean this close to zero is treated as floating-point error and reported as 0.
_ROUNDING_TOLERANCE = 1e-9


def _parse_list_sql(body: str, element_type: str) -> str:
    """Build SQL to parse a body's ``list``; null unless it is one JSON object matching the schema.

    The JSON parser stops after the first value and ignores trailing text. To detect this, the body
    is wrapped in an array followed by its own checksum, which only a well-formed body preserves.
    """
    checksum = f"xxhash64({body})"
    wrapped = f"""concat('{{"parts": [', {body}, ', {{"seal": ', string({checksum}), '}}]}}')"""
    schema = f"parts array<struct<list: array<{element_type}>, seal: string>>, rejected string"
    is_valid = (
        f"parsed.rejected IS NULL AND get(parsed.parts, 1).seal = string({checksum})"
    )
    # Passing the result through a one-element array parses the text once, not once per use.
    return f"""transform(array(from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})),
                         parsed -> if({is_valid}, get(parsed.parts, 0).list, NULL))[0]"""


def _steps(body: str) -> str:
    """Build SQL for the list elements with an integer ``dt``; null if the body is invalid."""
    # A single type mismatch fails the typed parse, so fall back to parsing each element separately.
    # Escaped quotes are replaced first so that a string element cannot be parsed as an object.
    sanitized = rf"""regexp_replace({body}, r'\\(["\\]|u0022)', '_')"""
    fallback = f"""transform({_parse_list_sql(sanitized, "string")},
                               text -> from_json(text, '{STEP_SCHEMA}', {_STRICT_JSON_OPTIONS}))"""
    return f"""filter(coalesce({_parse_list_sql(body, STEP_SCHEMA)}, {fallback}),
                      step -> step.dt IS NOT NULL)"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``steps``, which is null unless ``outcome`` is 'ok'.

    The other outcomes are 'no_response', 'http_error' and 'bad_body'.
    """
    steps = f"if(http_status < 400, {_steps('body')}, NULL) AS steps"
    outcome = """CASE WHEN http_status IS NULL THEN 'no_response'
                      WHEN http_status >= 400 THEN 'http_error'
                      WHEN steps IS NULL THEN 'bad_body'
                      ELSE 'ok' END AS outcome"""
    return responses.selectExpr("* EXCEPT (body)", steps).selectExpr("*", outcome)


def response_log(parsed: DataFrame) -> DataFrame:
    """Return the outcome, step count and UTC time range per request of :func:`parse_responses`."""
    return parsed.select(
        "location_id",
        "lat",
        "lon",
        "fetched_at",
        "outcome",
        F.array_size("steps").alias("step_count"),
        from_epoch("array_min(steps.dt)").alias("first_step"),
        from_epoch("array_max(steps.dt)").alias("last_step"),
    )


def failed_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests from :func:`parse_responses` that have no valid response body.

    A valid body is also reported, as 'undated_steps', if any ``dt`` is outside the date range.
    """
    out_of_range = (
        from_epoch(f"array_{agg}(steps.dt)").isNull() for agg in ("min", "max")
    )
    has_invalid_dt = (F.size("steps") > 0) & F.greatest(*out_of_range)
    outcome = F.when(has_invalid_dt, "undated_steps").otherwise(F.col("outcome"))
    return parsed.withColumn("outcome", outcome).filter("outcome != 'ok'").drop("steps")


def explode_steps(parsed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Explode :func:`parse_responses` to one row per step, with ``forecast_at`` in ``time_zone``.

    A step with an out-of-range ``dt``, such as one in milliseconds, is kept with a null timestamp.
    """
    # A plain explode would make Spark parse each body again just to skip the empty lists.
    steps = parsed.select("location_id", "fetched_at", F.inline_outer("steps"))
    return steps.filter(F.col("dt").isNotNull()).select(
        "location_id",
        from_epoch("dt", time_zone).alias("forecast_at"),
        "fetched_at",
        F.col("main.temp").alias("temp"),
        F.col("wind.speed").alias("speed_wind_s"),
    )


def forecast_table(parsed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return :func:`explode_steps` with a date, and time of day as string, interval and seconds."""
    seconds = seconds_since_midnight("forecast_at")
    return (
        explode_steps(parsed, time_zone)
        .withColumn("time_seconds", seconds)
        .select(
            "location_id",
            "fetched_at",
            F.col("forecast_at").cast("date").alias("forecast_date"),
            format_duration("time_seconds").alias("forecast_time"),
            F.expr("make_dt_interval(0, 0, 0, time_seconds) AS time_since_midnight"),
            "time_seconds",
            "temp",
            "speed_wind_s",
        )
    )


def intraday_profile(forecast: DataFrame) -> DataFrame:
    """Average temperature and wind of :func:`forecast_table` per location, date and time of day."""

    def mean(name: str) -> Column:
        return F.expr(f"if(abs(avg({name})) <= {_ROUNDING_TOLERANCE}, 0, avg({name}))")

    return forecast.groupBy("location_id", "forecast_date", "time_seconds").agg(
        format_duration("time_seconds", with_seconds=False).alias("time_label"),
        F.count("*").alias("points"),
        mean("temp").alias("avg_temp"),
        mean("speed_wind_s").alias("avg_wind"),
    )


def get_latest_steps(steps: DataFrame) -> DataFrame:
    """Return the most recently fetched step per location and forecast time.

    Ties are broken by highest temperature, then by highest wind speed.
    """
    return get_latest_versions(steps, STEP_KEY, STEP_VERSION)
