"""Streaming job that maintains the latest forecast for each location and time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.loaders.findings import record_findings
from tillmark.operators import forecasts
from tillmark.operators.upsert import newer_versions
from tillmark.session import materialize, run_concurrently, ensure_min_partitions
from tillmark.sources.store import Transaction, TableStore, partition_by_period
from tillmark.streaming.runner import start_exactly_once_stream

LATEST_FORECAST = "latest_forecast"
FAILED_REQUESTS = "failed_requests"


def start_forecasts_stream(
    responses: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_forecast`` and ``failed_requests`` from a stream of responses.

    Failed responses never delete forecasts, and late-arriving ones never overwrite newer data.
    """
    return start_exactly_once_stream(
        responses, store, LATEST_FORECAST, _apply_batch, interval
    )


def _apply_batch(responses: DataFrame, change: Transaction) -> None:
    parsed = materialize(forecasts.parse_responses(ensure_min_partitions(responses)))
    steps = materialize(forecasts.get_latest_steps(forecasts.explode_steps(parsed)))
    failures = forecasts.failed_requests(parsed)
    change.create(
        LATEST_FORECAST,
        steps.schema,
        partition_by_period("forecast_at"),
        forecasts.STEP_KEY,
    )
    merge_fn = partial(
        newer_versions, keys=forecasts.STEP_KEY, version=forecasts.STEP_VERSION
    )
    writes = [
        lambda: change.merge(LATEST_FORECAST, steps, merge_fn),
        lambda: record_findings(change, FAILED_REQUESTS, failures, "fetched_at"),
    ]
    run_concurrently(parsed.sparkSession, writes)
