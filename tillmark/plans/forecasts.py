"""Weather forecast reports built from the API requests and responses in ``forecast_raw``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import forecasts
from tillmark.session import materialize, ensure_min_partitions
from tillmark.sources.store import TableStore
from tillmark.sources.tables import Source, read_table


def _load_parsed_responses(spark: SparkSession, source: Source) -> DataFrame:
    return forecasts.parse_responses(
        ensure_min_partitions(read_table(spark, source, "forecast_raw"))
    )


def read_forecasts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's outcome and, for valid responses, the forecast time range."""
    return forecasts.response_log(_load_parsed_responses(spark, source))


def latest_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently fetched forecast for each location and UTC timestamp."""
    return forecasts.get_latest_steps(
        forecasts.explode_steps(_load_parsed_responses(spark, source))
    )


def intraday_profile(
    spark: SparkSession, source: Source, zone: str = "Europe/Helsinki"
) -> DataFrame:
    """Return temperature and wind speed by local time of day for each location and date."""
    return forecasts.intraday_profile(
        forecasts.forecast_table(_load_parsed_responses(spark, source), zone)
    )


def forecast_etl(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Publish all forecast steps, intraday profiles and failed requests, and return the steps."""
    parsed = materialize(_load_parsed_responses(spark, source))
    steps = forecasts.forecast_table(parsed, zone)
    published = TableStore(spark, destination).publish(
        {
            # Drop the interval column because few tools besides Spark can read it from Parquet.
            "forecast": steps.drop("time_since_midnight"),
            "intraday_profile": forecasts.intraday_profile(steps),
            "failed_requests": forecasts.failed_requests(parsed),
        }
    )
    return published["forecast"]
