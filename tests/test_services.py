"""Tests for the service clients, with network calls stubbed. URLs and API keys are fake."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from datetime import datetime, timedelta

import pytest

from tests.support import assert_same_rows, collect_rows
from tillmark.plans import forecasts
from tillmark.sources import services
from tillmark.sources.formats import write_dataset
from tillmark.sources.services import HttpGetTransport, HttpResponse

PULLED_AT = datetime(2023, 6, 2, 3, 0, 0, 1)
TIMES = [
    "2023-04-30 23:59:59.999999",
    "2023-05-01 00:00:00",
    "2023-05-01 12:00:00.000000",
    "2023-05-01 12:00:00.000000",
    "2023-05-02 00:00:00",
    "2023-05-03 00:00:00",
]


def test_adjacent_date_ranges_do_not_overlap(spark, table, tmp_path):
    records = [
        ("", None, "run", ts, "{'a': 1}", PULLED_AT)
        for ts in [*TIMES, "2023-05-01", None]
    ]
    write_dataset(table("attempts_raw", records), f"{tmp_path}/records", "json")

    def read_range(start, end):
        return services.read_attempts(spark, f"{tmp_path}/records", start, end)

    assert_same_rows(read_range("2023-05-01", "2023-05-02"), records[1:4])
    assert_same_rows(read_range("2023-05-02", "2023-05-03"), records[4:5])


def test_read_prunes_partitions_outside_date_range(spark, tmp_path):
    for day, line in (
        ("2023-05-01", json.dumps({"created_at": TIMES[1]})),
        ("2023-05-02", '{"cut'),
    ):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "records.json").write_text(line)

    first_day = services.read_attempts(spark, str(tmp_path), "2023-05-01", "2023-05-02")
    assert collect_rows(first_day) == [(None, None, None, TIMES[1], None, None)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        services.read_attempts(
            spark, str(tmp_path), "2023-05-01", "2023-05-03"
        ).collect()


@pytest.mark.parametrize(
    "start, end",
    [("1 May", "2023-06-01"), ("2023-05-01", "2023-6-1"), ("2023-05-02", "2023-05-01")],
)
def test_rejects_invalid_date_range(spark, start, end):
    with pytest.raises(ValueError):
        services.read_attempts(spark, "never opened", start, end)


def test_fetch_returns_each_record_once(spark):
    timestamps = list(TIMES)

    def inclusive_range_service(params):
        start, end = (
            datetime.fromisoformat(params[bound]) for bound in ("start", "end")
        )
        matching = [
            ts for ts in timestamps if start <= datetime.fromisoformat(ts) <= end
        ]
        return HttpResponse(
            200, json.dumps([{"created_at": ts, "is_correct": 1} for ts in matching])
        )

    fetched = services.fetch_attempts(
        spark,
        inclusive_range_service,
        "2023-05-01",
        "2023-05-03",
        PULLED_AT,
        timedelta(hours=6),
        3,
    )
    assert_same_rows(
        fetched, [(None, 1.0, None, ts, None, PULLED_AT) for ts in TIMES[1:5]]
    )


def test_fetch_deduplicates_undated_records_across_windows(spark):
    response = HttpResponse(
        200, json.dumps([{"created_at": "soon"}, {"created_at": "soon"}, {}])
    )
    fetched = services.fetch_attempts(
        spark,
        lambda _: response,
        "2023-05-01",
        "2023-05-02",
        PULLED_AT,
        timedelta(hours=6),
        2,
    )
    assert_same_rows(fetched.select("created_at"), [("soon",), ("soon",), (None,)])


def test_fetch_attempts_aborts_on_failed_request(spark):
    def fake_service(params):
        return HttpResponse(
            500 if params["start"].startswith("2023-05-01 17") else 200, "[]"
        )

    with pytest.raises(Exception, match="failed with status 500"):
        services.fetch_attempts(
            spark, fake_service, "2023-05-01", "2023-05-02", PULLED_AT, connections=2
        )


def test_fetch_forecasts_continues_after_failed_request(spark):
    def fake_service(params):
        if params["lat"] == 2:
            raise TimeoutError
        assert params["units"] == "metric"
        return (
            HttpResponse(429, "slow down")
            if params["lat"]
            else HttpResponse(200, '{"list": [{"dt": 0}]}')
        )

    locations = spark.range(3).selectExpr(
        "id AS location_id", "id AS lat", "30.3 AS lon"
    )
    fetch_log = forecasts.read_forecasts(
        spark, {"forecast_raw": services.fetch_forecasts(locations, fake_service, 2)}
    )
    outcomes = [(0, "ok"), (1, "http_error"), (2, "no_response")]
    assert_same_rows(fetch_log.select("location_id", "outcome"), outcomes)


def test_http_transport_sends_default_params_and_returns_error_responses(monkeypatch):
    def fake_urlopen(url, timeout):
        if "key=wrong" in url:
            raise urllib.error.HTTPError(url, 401, "refused", {}, io.BytesIO(b"no"))
        return urllib.response.addinfourl(io.BytesIO(url.encode()), {}, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpGetTransport("https://service.example/data?v=2", {"key": "made up"})
    assert transport({"lat": 1.5}) == (
        200,
        "https://service.example/data?v=2&key=made+up&lat=1.5",
    )
    assert transport({"key": "wrong"}) == (401, "no")
    assert "made up" not in repr(transport)
