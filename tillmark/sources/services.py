"""Ingest grading and weather data through API calls on the executors or from landed files."""

from __future__ import annotations

import json
import math
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark import schemas
from tillmark.functions.times import (
    TimeLike,
    parse_day,
    parse_event_time,
    time_literal,
    in_time_range,
)
from tillmark.session import materialize
from tillmark.sources.formats import read_dataset


class HttpResponse(NamedTuple):
    """An HTTP status code and response body."""

    status: int
    body: str


Day = date | str
Transport = Callable[[Mapping[str, Any]], HttpResponse]


@dataclass(frozen=True)
class HttpGetTransport:
    """Send GET requests to ``url``, adding ``fixed`` query parameters such as API keys."""

    url: str
    fixed: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, parameters: Mapping[str, Any]) -> HttpResponse:
        query = urllib.parse.urlencode({**self.fixed, **parameters})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        try:
            response = urllib.request.urlopen(request_url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return HttpResponse(
                response.status, response.read().decode(errors="replace")
            )


def parse_date_range(
    start: Day | None, end: Day | None
) -> tuple[date | None, date | None]:
    """Parse and validate the date range ``[start, end)``, with both bounds at midnight."""
    start_date, end_date = (
        None if day is None else parse_day(day) for day in (start, end)
    )
    if start_date and end_date and end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return start_date, end_date


def filter_attempts_by_date(
    raw_df: DataFrame, start: Day | None, end: Day | None, include_undated: bool = False
) -> DataFrame:
    """Return the raw attempts created in ``[start, end)``, where ``None`` means unbounded.

    Attempts with unparseable timestamps are kept only if ``include_undated`` is true.
    """
    start_date, end_date = parse_date_range(start, end)
    created_at_str = F.col("created_at")
    in_range = F.lit(True)
    # Valid timestamps sort lexicographically, and a plain string comparison allows file skipping.
    if start_date:
        in_range &= created_at_str >= start_date.isoformat()
    if end_date:
        in_range &= created_at_str < end_date.isoformat()
    is_undated = parse_event_time("created_at").isNull()
    return raw_df.filter(
        in_range | is_undated if include_undated else in_range & ~is_undated
    )


def read_attempts(
    spark: SparkSession,
    path: str,
    start: Day | None,
    end: Day | None,
    include_undated: bool = False,
) -> DataFrame:
    """Read attempts from landed JSON files and apply :func:`filter_attempts_by_date`.

    If the files are partitioned by creation date as ``day=yyyy-MM-dd``, only partitions in range
    are read, plus those without a valid date if ``include_undated`` is true. A corrupt or missing
    file fails the read.
    """
    start_date, end_date = parse_date_range(start, end)
    records = read_dataset(spark, path, schemas.ATTEMPTS_RAW, "json")
    if "day" in records.columns:
        partition_filter = F.coalesce(
            in_time_range("try_cast(day AS date)", start_date, end_date),
            F.lit(include_undated),
        )
        records = records.filter(partition_filter).drop("day")
    return filter_attempts_by_date(records, start_date, end_date, include_undated)


def fetch_attempts(
    spark: SparkSession,
    transport: Transport,
    start: Day,
    end: Day,
    pulled_at: TimeLike,
    window: timedelta = timedelta(hours=1),
    connections: int = 16,
) -> DataFrame:
    """Fetch the attempts created in ``[start, end)`` from the grading service.

    Executors send one request per ``window``, with ``start`` and ``end`` parameters, and each
    response is a JSON array of records. Any failed request aborts the fetch. Records with
    unparseable timestamps are kept. Responses are materialized so that later actions do not
    repeat the requests.
    """
    start_ts, end_ts = (
        datetime.fromordinal(day.toordinal()) for day in parse_date_range(start, end)
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            bounds = (
                start_ts + index * window,
                min(start_ts + (index + 1) * window, end_ts),
            )
            since, until = (bound.isoformat(" ", "microseconds") for bound in bounds)
            response = transport({"start": since, "end": until})
            records = json.loads(response.body) if response.status < 400 else None
            if not isinstance(records, list):
                raise OSError(
                    f"the pull from {since} failed with status {response.status}"
                )
            json_records = pa.array(map(json.dumps, records), pa.string())
            bound_arrays = (
                pa.repeat(bound, len(json_records)) for bound in (since, until)
            )
            yield pa.record_batch(
                [json_records, *bound_arrays], ["record", "since", "until"]
            )

    windows = spark.range(
        math.ceil((end_ts - start_ts) / window), numPartitions=connections
    )
    raw_df = windows.mapInArrow(
        fetch_partition, "record string, since string, until string"
    )
    record = F.from_json("record", schemas.ATTEMPTS_RAW, {"mode": "FAILFAST"})
    records = raw_df.select(F.inline(F.array(record)), "since", "until")

    # Enforce half-open windows to avoid duplicates if the service treats both bounds as inclusive.
    created_at = parse_event_time("created_at")
    since, until = (F.col(bound).cast("timestamp_ntz") for bound in ("since", "until"))
    filtered_df = materialize(
        records.filter(
            created_at.isNull() | (created_at >= since) & (created_at < until)
        )
    )
    # Undated records may be returned for every window, so deduplicate them across windows.
    columns = filtered_df.drop("since", "until").columns
    window_counts = (
        filtered_df.filter(created_at.isNull()).groupBy(*columns, "since").count()
    )
    undated_copies = window_counts.groupBy(*columns).agg(
        F.expr("sequence(1, max(count)) AS copies")
    )
    undated_df = undated_copies.select(*columns, F.explode("copies")).select(columns)
    attempts = (
        filtered_df.filter(created_at.isNotNull()).select(columns).union(undated_df)
    )
    return attempts.withColumn("pulled_at", F.expr(time_literal(pulled_at)))


def fetch_forecasts(
    locations: DataFrame, transport: Transport, connections: int = 16
) -> DataFrame:
    """Fetch one forecast in metric units per row of ``location_id``, ``lat`` and ``lon``.

    Returns the materialized requests and responses in the ``forecast_raw`` schema. A request that
    gets no response has a null status and body, and does not affect other requests.
    """

    def fetch_forecast(location: dict[str, Any]) -> dict[str, Any]:
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            status, body = transport(
                {"lat": location["lat"], "lon": location["lon"], "units": "metric"}
            )
        except (OSError, HTTPException):
            status = body = None
        return {
            **location,
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = [
            ("fetched_at", pa.timestamp("us")),
            ("http_status", pa.int32()),
            ("body", pa.string()),
        ]
        for batch in batches:
            schema = pa.schema([*batch.schema, *response_fields])
            yield pa.RecordBatch.from_pylist(
                [fetch_forecast(row) for row in batch.to_pylist()], schema
            )

    requests_df = locations.selectExpr(
        "bigint(location_id)", "double(lat)", "double(lon)"
    )
    return materialize(
        requests_df.repartition(connections).mapInArrow(
            fetch_partition, schemas.FORECAST_RAW
        )
    )
