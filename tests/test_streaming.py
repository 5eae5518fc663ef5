"""Whatever the batches, stops and replays, each stream ends on the batch result of its rows."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows, run_sql
from tillmark.plans import (
    forecasts_sql,
    marketing_sql,
    retail_sql,
    segmentation_sql,
    streams,
)
from tillmark.plans.attempts import upsert_attempts
from tillmark.plans.forecasts import latest_forecast
from tillmark.sources.files import Folder
from tillmark.sources.formats import write_dataset
from tillmark.sources.store import TableStore

STREAMS = {
    streams.follow_retention: ("user_entries", marketing_sql.COHORT_RETENTION),
    streams.follow_buyers: ("purchases", segmentation_sql.buyer_metrics()),
    streams.follow_receipts: ("order_lines", retail_sql.DAILY_RECEIPTS),
    streams.follow_forecasts: ("forecast_raw", forecasts_sql.LATEST_FORECAST),
    streams.follow_attempts: ("attempts_raw", None),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_survives_a_stop_on_either_side_of_a_commit(
    spark, rough_tables, tmp_path, monkeypatch, job
):
    name, sql = STREAMS[job]
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = pq.read_table(rough_tables / f"{name}.parquet")
    for part in range(3):
        pq.write_table(rows[part::3], landing / f"part{part}.parquet")
    fixed = {"source": rough_tables} if name in ("user_entries", "purchases") else {}

    def run():
        return job(spark, str(landing), tmp_path / "tables", files_per_batch=1, **fixed)

    commit = Folder.create_text
    fates = iter(["kept", "stop before", "stop after", "kept"])

    def unreliable_commit(*arguments):
        fate = next(fates)
        if fate != "stop before":
            commit(*arguments)
        if fate != "kept":
            raise InterruptedError(fate)

    monkeypatch.setattr(Folder, "create_text", unreliable_commit)
    for fate in ("stop before", "stop after"):
        with pytest.raises(StreamingQueryException, match=fate):
            run()

    if sql:
        _, expected = run_sql(rough_tables, sql)
    else:
        expected = brute_force.daily_summary(
            brute_force.deduplicate_attempts(read_rows(rough_tables, name))
        )
    assert_same_rows(run(), expected)
    assert_same_rows(run(), expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Lands rows as JSON and runs a streaming job over whatever is new."""

    def land_and_run(job, rows, **options):
        landing = tmp_path / "landing"
        write_dataset(
            rows.coalesce(1), f"{landing}/{len(list(landing.glob('*')))}", "json"
        )
        return job(
            spark, str(landing), tmp_path / "tables", file_format="json", **options
        )

    return land_and_run


def test_a_regrade_lowers_successes_and_a_stale_pull_does_not_undo_it(
    spark, table, deliver, tmp_path
):
    def pull(day, *records):
        rows = [("a", *record, datetime(2023, 6, day)) for record in records]
        raw = table("attempts_raw", rows, "user_id created_at is_correct pulled_at")
        return sorted(collect_rows(deliver(streams.follow_attempts, raw)))

    april, may = date(2023, 4, 3), date(2023, 5, 1)
    first = pull(
        1, (f"{april} 10:00:00", 1.0), (f"{may} 10:00:00", 1.0), ("pending", 1.0)
    )
    assert first == [(april, 1, 1, 1), (may, 1, 1, 1)]
    assert pull(3, (f"{may} 10:00:00", None)) == [(april, 1, 1, 1), (may, 1, 0, 1)]
    assert pull(2, (f"{may} 10:00:00", 1.0)) == [(april, 1, 1, 1), (may, 1, 0, 1)]
    unreadable = TableStore(spark, tmp_path / "tables").snapshot()[
        "unreadable_attempts"
    ]
    assert collect_rows(unreadable.select("created_text")) == [("pending",)]


def test_a_stream_summarizes_what_was_backfilled_before_it(
    spark, table, deliver, tmp_path
):
    def records(time):
        return table(
            "attempts_raw", [(time, datetime(2023, 6, 1))], "created_at pulled_at"
        )

    upsert_attempts(
        spark, {"attempts_raw": records("2023-04-03 10:00:00")}, tmp_path / "tables"
    )
    summary = deliver(streams.follow_attempts, records("2023-05-01 10:00:00"))
    assert_same_rows(
        summary, [(date(2023, 4, 3), 1, 0, 0), (date(2023, 5, 1), 1, 0, 0)]
    )


def test_the_unseen_row_goes_once_a_whole_cohort_has_visited(table, deliver):
    accounts = [(user, 1, datetime(2022, 2, 5)) for user in (100, 101)]
    source = {
        "platform_users": table("platform_users", accounts, "id is_active date_joined")
    }

    def visit(*visits):
        rows = [(user, datetime(2022, month, 1)) for user, month in visits]
        retention = deliver(
            streams.follow_retention,
            table("user_entries", rows, "user_id entry_at"),
            source=source,
        )
        return {
            row.activity_month and row.activity_month.month: row.active_users
            for row in retention.collect()
        }

    assert visit((100, 1), (101, 1)) == {None: 0}
    assert visit((100, 3), (100, 4)) == {None: 0, 3: 1, 4: 1}
    assert visit((100, 2), (100, 3)) == {None: 0, 2: 1, 3: 1, 4: 1}
    assert visit((101, 3)) == {2: 1, 3: 2, 4: 1}


def test_a_receipt_split_over_batches_counts_once(table, deliver):
    def sell(*lines):
        rows = [
            (order, datetime(2022, 1, day), Decimal(price), Decimal(1))
            for order, day, price in lines
        ]
        sold = table("order_lines", rows, "order_id accepted_at price quantity")
        return {
            row.day.day: row[1:]
            for row in deliver(streams.follow_receipts, sold).collect()
        }

    assert sell((1, 1, 10)) == {1: (1, 10, 10)}
    assert sell((1, 1, 10), (2, 1, 1), (1, 2, 4)) == {1: (2, 21, 10.5), 2: (1, 4, 4)}
    assert sell((None, 1, 99)) == {1: (2, 21, 10.5), 2: (1, 4, 4)}


def test_the_newest_forecast_wins_in_a_stream_as_in_a_batch(spark, table, deliver):
    def response(day, status, *steps):
        listed = [
            {"dt": dt, "main": {"temp": t}, "wind": {"speed": w}} for dt, t, w in steps
        ]
        return 1, 0.0, 0.0, datetime(2024, 3, day), status, json.dumps({"list": listed})

    first = [response(27, 200, (0, 5, 1), (1, 1, 9), (2, 3, 1), (3, 7, 7))]
    second = [response(26, 200, (0, 9, 9)), response(27, 200, (1, 2, None), (2, 3, 2))]
    second += [response(28, 200, (3, None, None)), response(29, 500, (0, 8, 8))]
    winners = [
        (0, 27, 5.0, 1.0),
        (1, 27, 2.0, None),
        (2, 27, 3.0, 2.0),
        (3, 28, None, None),
    ]
    expected = [
        (1, datetime(1970, 1, 1, 0, 0, dt), datetime(2024, 3, day), *values)
        for dt, day, *values in winners
    ]

    deliver(streams.follow_forecasts, table("forecast_raw", first))
    assert_same_rows(
        deliver(streams.follow_forecasts, table("forecast_raw", second)), expected
    )
    at_once = latest_forecast(
        spark, {"forecast_raw": table("forecast_raw", first + second)}
    )
    assert_same_rows(at_once, expected)
