import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, collect_rows
from tillmark import schemas
from tillmark.operators.forecasts import forecast_table, parse_responses
from tillmark.plans import forecasts
from tillmark.sources.store import TableStore

FETCHED_AT = datetime(2024, 3, 26)


@pytest.fixture
def responses(table):
    """Return a source builder that takes (status, body) pairs. Malformed bodies are synthetic."""

    def build_source(*http_responses):
        rows = [
            (location_id, 0.0, 0.0, FETCHED_AT, *response)
            for location_id, response in enumerate(http_responses)
        ]
        return {"forecast_raw": table("forecast_raw", rows)}

    return build_source


def test_response_body_must_be_valid_json_object_with_list(spark, responses):
    valid_bodies = [
        '{"list": []}',
        ' {"list": [1, "a", null]}\n',
        '{"seal": {}, "rejected": 1, "list": []}',
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "{}",
        '{"list": null}',
        '{"list": {}}',
        '{"list": ""}',
    ]
    invalid_bodies += [
        '[{"list": []}]',
        '{"list": []',
        '{"list": []} x',
        '{"list": []}]}',
        "{'list': []}",
    ]
    invalid_bodies += [
        '{"list": []}, {"list": []}',
        '{"list": [], "x": NaN}',
        '{"list": [{"dt": 1},]}',
    ]
    http_responses = [
        (None, valid_bodies[0]),
        (400, valid_bodies[0]),
        *((399, body) for body in valid_bodies + invalid_bodies),
    ]

    request_log = forecasts.read_forecasts(spark, responses(*http_responses)).orderBy(
        "location_id"
    )
    assert collect_rows(request_log.select("outcome", "step_count")) == [
        ("no_response", None),
        ("http_error", None),
        *[("ok", 0)] * len(valid_bodies),
        *[("bad_body", None)] * len(invalid_bodies),
    ]


def test_malformed_element_does_not_affect_other_elements(spark, responses):
    elements = [
        '{"dt": 1, "main": {"temp": -3}, "wind": {"speed": 1e1}, "extra": ["\\"", {}]}',
        '{"dt": 2, "main": {"temp": "3"}, "wind": {"speed": "NaN"}}',
        '{"main": 7, "dt": 3, "wind": {"speed": 2.5}}',
        '{"main": {"temp": [1]}, "wind": [{"speed": 1}], "dt": 4}',
        '{"dt": 5.0}, {"dt": "6"}, {"dt": true}, {"dt": 9223372036854775807}, {}',
        '8, null, [{"dt": 9}], "{\\"dt\\": 10}"',
    ]
    steps = forecasts.forecast_etl(
        spark, responses((200, f'{{"list": [{", ".join(elements)}]}}'))
    )
    assert_same_rows(
        steps.select("time_seconds", "temp", "speed_wind_s"),
        [
            (1, -3.0, 10.0),
            (2, None, None),
            (3, None, 2.5),
            (4, None, None),
            (None, None, None),
        ],
    )


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(0, 9)
    | st.sampled_from([0.5, "", "3", 'a"\\'])
)
_JSON = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(
        st.sampled_from(["dt", "temp", "speed", "list"]), children, max_size=2
    ),
    max_leaves=3,
)
_FORECAST_STEPS = st.fixed_dictionaries(
    {"dt": st.integers(0, 9) | _JSON},
    optional={
        "main": st.fixed_dictionaries({"temp": _JSON}) | _JSON,
        "wind": st.fixed_dictionaries({"speed": _JSON}) | _JSON,
    },
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(_FORECAST_STEPS | _JSON, min_size=1, max_size=2),
        min_size=25,
        max_size=40,
    )
)
def test_parsing_arbitrary_json_matches_python_reference(spark, step_lists):
    def get_nested_float(step, outer_key, inner_key):
        value = (
            step[outer_key].get(inner_key)
            if isinstance(step.get(outer_key), dict)
            else None
        )
        return float(value) if type(value) in (int, float) else None

    rows, expected = [], []
    for location_id, steps in enumerate(step_lists):
        body = json.dumps({"list": steps}, sort_keys=location_id % 2 == 0)
        rows.append((location_id, 0.0, 0.0, FETCHED_AT, 200, body))
        expected += [
            (
                location_id,
                step["dt"],
                get_nested_float(step, "main", "temp"),
                get_nested_float(step, "wind", "speed"),
            )
            for step in steps
            if isinstance(step, dict) and type(step.get("dt")) is int
        ]
    actual = forecast_table(
        parse_responses(spark.createDataFrame(rows, schemas.FORECAST_RAW))
    )
    assert_same_rows(
        actual.select("location_id", "time_seconds", "temp", "speed_wind_s"), expected
    )


def test_time_of_day_is_returned_as_string_interval_and_seconds(responses):
    parsed = parse_responses(responses((200, '{"list": [{"dt": -1}]}'))["forecast_raw"])
    [step] = collect_rows(forecast_table(parsed))
    assert step[2:6] == (
        date(1969, 12, 31),
        "23:59:59",
        timedelta(seconds=86_399),
        86_399,
    )


def test_repeated_hour_is_averaged_and_float_error_rounds_to_zero(spark, responses):
    steps = [(1729987200, 0.1), (1729987200, 0.2), (1729990800, -0.3)]
    elements = ", ".join(
        f'{{"dt": {dt}, "main": {{"temp": {temp}}}}}' for dt, temp in steps
    )
    profile = forecasts.intraday_profile(
        spark, responses((200, f'{{"list": [{elements}]}}'))
    )
    assert collect_rows(profile) == [
        (0, date(2024, 10, 27), 10_800, "03:00", 3, 0.0, None)
    ]


def test_etl_reports_failed_requests_and_overwrites_tables(spark, responses, tmp_path):
    forecasts.forecast_etl(
        spark, responses((200, '{"list": [{"dt": 1}, {"dt": 2}]}')), tmp_path
    )
    source = responses((200, '{"list": [{"dt": 0}]}'), (503, "later"), (200, "{"))
    steps = forecasts.forecast_etl(spark, source, tmp_path, zone="America/Lima")

    assert collect_rows(steps) == [
        (0, FETCHED_AT, date(1969, 12, 31), "19:00:00", 68_400, None, None)
    ]
    published = TableStore(spark, tmp_path).snapshot()
    failures = published["failed_requests"].select("http_status", "outcome")
    assert_same_rows(failures, [(503, "http_error"), (200, "bad_body")])
    assert published["intraday_profile"].count() == 1


def test_step_with_out_of_range_timestamp_is_kept_and_reported(
    spark, responses, tmp_path
):
    epoch_seconds = (1711411200, 1711411200000, 253402300799)
    source = responses(
        (200, json.dumps({"list": [{"dt": dt} for dt in epoch_seconds]}))
    )
    [log_entry] = forecasts.read_forecasts(spark, source).collect()
    assert log_entry[4:] == ("ok", 3, FETCHED_AT, None)

    steps = forecasts.forecast_etl(spark, source, tmp_path).select(
        "forecast_date", "forecast_time"
    )
    assert_same_rows(
        steps, [(FETCHED_AT.date(), "00:00:00"), (None, None), (date.max, "23:59:59")]
    )
    failures = TableStore(spark, tmp_path).snapshot()["failed_requests"]
    assert collect_rows(failures.select("outcome")) == [("undated_steps",)]
    profile = forecasts.intraday_profile(spark, source).select(
        "forecast_date", "points"
    )
    assert_same_rows(profile, [(FETCHED_AT.date(), 1), (None, 2)])
