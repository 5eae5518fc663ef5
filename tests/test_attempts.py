from collections import defaultdict
from datetime import date, datetime
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark import schemas
from tillmark.loaders.attempts import record_undated
from tillmark.plans import attempts
from tillmark.sources.store import TableStore

RECORD_COLUMNS = "user_id created_at is_correct pulled_at"


def select_attempt_fields(rows):
    return [tuple(row[name] for name in brute_force.ATTEMPT_FIELDS) for row in rows]


def test_passback_params_are_parsed_as_python_literals(spark, table):
    # The keys and the malformed or malicious payloads are synthetic.
    cases = {
        "{'oauth_consumer_key': 'k'}": ("u", "k", 0.0),
        '{"oauth_consumer_key": ""}': ("u", "", 0.0),
        "{'oauth_consumer_key': 'a', 'oauth_consumer_key': 'b'}": ("u", "b", 0.0),
        r"{'oauth_consumer_key': 'it\'s \u00e9\\', 'n': [1, {}], 'ok': True,}": (
            "u",
            "it's é\\",
            0.0,
        ),
        r"{'oauth_consumer_key': '\ud800'}": ("u", "\ufffd", 0.0),
        "{'note': 'user_id', 'x': 'y'}": ("u", None, 0.0),
        "{'inner': {'user_id': 'v'}}": ("u", None, 0.0),
        "{'user_id': 'v', 'is_correct': 1}": ("v", None, 1.0),
        "{'user_id': None, 'is_correct': True}": (None, None, None),
        "{'user_id': 5, 'is_correct': 1" + "0" * 400 + "}": (None, None, None),
        "{'is_correct': '1'}": ("u", None, None),
    }
    ignored_payloads = [
        None,
        "",
        "{}",
        "None",
        "7",
        "['x']",
        "{'user_id': null}",
        "{'user_id': 'v'",
        "{[]: 1}",
    ]
    ignored_payloads += [
        "{'user_id': 'a\nb'}",
        "{'user_id': str(1)}",
        "{'user_id': 'v'} x",
        "[" * 5000,
        "\0",
    ]
    cases |= dict.fromkeys(ignored_payloads, ("u", None, 0.0))

    raw_df = table(
        "attempts_raw",
        [("u", 0.0, text) for text in cases],
        "user_id is_correct passback_params",
    )
    normalized_df = attempts.normalize_attempts(spark, {"attempts_raw": raw_df})
    assert (
        dict(
            zip(
                cases,
                collect_rows(
                    normalized_df.select("user_id", "oauth_consumer_key", "is_correct")
                ),
            )
        )
        == cases
    )


_TEXTS = st.text("a'\"\\:, {}\né", max_size=4)
_VALUES = (
    _TEXTS
    | st.none()
    | st.booleans()
    | st.integers(-2, 2)
    | st.lists(_TEXTS, max_size=2)
)
_KEYS = st.sampled_from([*brute_force.ATTEMPT_FIELDS, "other"])
_LITERALS = (st.dictionaries(_KEYS, _VALUES) | st.dictionaries(_KEYS, _KEYS)).map(repr)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_LITERALS, min_size=30, max_size=60))
def test_flattening_arbitrary_dicts_matches_python_reference(spark, literals):
    rows = [{"user_id": "u", "passback_params": text} for text in literals]
    raw_df = spark.createDataFrame(rows, schemas.ATTEMPTS_RAW).coalesce(1)
    expected = [tuple(brute_force.flatten_attempt(row).values()) for row in rows]
    assert_same_rows(
        attempts.normalize_attempts(spark, {"attempts_raw": raw_df}), expected
    )


def test_flattening_matches_brute_force(spark, any_tables):
    flattened_rows = map(
        brute_force.flatten_attempt, read_rows(any_tables, "attempts_raw")
    )
    assert_same_rows(
        attempts.normalize_attempts(spark, any_tables),
        [tuple(row.values()) for row in flattened_rows],
    )


def test_incremental_upserts_match_brute_force(spark, any_tables):
    stored_df = attempts.upsert_attempts(spark, any_tables)
    expected = brute_force.deduplicate_attempts(read_rows(any_tables, "attempts_raw"))
    assert_same_rows(stored_df.drop("id"), select_attempt_fields(expected))
    assert stored_df.select("id").dropna().distinct().count() == len(expected)


def test_upsert_is_idempotent_and_independent_of_batching(
    spark, rough_tables, tmp_path
):
    single_batch_rows = collect_rows(
        attempts.upsert_attempts(spark, rough_tables, tmp_path, cutoffs=[])
    )
    assert_same_rows(attempts.upsert_attempts(spark, rough_tables), single_batch_rows)
    assert_same_rows(
        attempts.upsert_attempts(spark, rough_tables, tmp_path), single_batch_rows
    )


def test_keys_with_same_concatenation_get_distinct_ids(spark, table):
    keys = [("ab", "c"), ("a", "bc"), (None, "x"), ("x", None), ("", "x"), ("-", "x")]
    rows = [(*key, "2023-04-01 10:00:00", datetime(2023, 4, 2)) for key in keys]
    raw_df = table("attempts_raw", rows, "user_id attempt_type created_at pulled_at")
    stored_df = attempts.upsert_attempts(spark, {"attempts_raw": raw_df}, cutoffs=[])
    assert stored_df.select("id").distinct().count() == len(keys)


def test_date_range_summary_matches_brute_force(spark, any_tables):
    raw_rows = read_rows(any_tables, "attempts_raw")
    in_range = [
        row
        for row in raw_rows
        if "2023-04-01" <= (row["created_at"] or "") < "2023-07-01"
    ]
    expected = brute_force.daily_summary(brute_force.deduplicate_attempts(in_range))
    assert_same_rows(attempts.attempts_etl(spark, any_tables), expected)


@pytest.fixture
def source(table):
    rows = [
        ("a", "2023-04-30 23:59:59.999999", 1.0, datetime(2023, 5, 1)),
        ("a", "2023-05-01 00:00:00", 1.0, datetime(2023, 5, 2)),
        ("a", "2023-05-01 00:00:00.000000", None, datetime(2023, 5, 9)),
        *[("b", "2023-05-20 08:00:00", 2.0, datetime(2023, 5, 9))] * 2,
        ("c", "pending", 1.0, datetime(2023, 5, 9)),
    ]
    return {"attempts_raw": table("attempts_raw", rows, RECORD_COLUMNS)}


def test_etl_validates_loads_and_summarizes_only_requested_range(
    spark, source, tmp_path
):
    tables_dir = tmp_path / "tables"
    reports_dir = tmp_path / "reports"
    attempts.attempts_etl(
        spark, source, tables_dir, reports_dir, "2023-04-01", "2023-05-01"
    )
    for _ in range(2):
        summary = attempts.attempts_etl(
            spark, source, tables_dir, reports_dir, "2023-05-01", "2023-06-01"
        )
        assert_same_rows(
            summary, [(date(2023, 5, 1), 1, 0, 1), (date(2023, 5, 20), 1, 0, 1)]
        )
        assert TableStore(spark, tables_dir).snapshot()["attempts"].count() == 3

    published = TableStore(spark, reports_dir).snapshot()
    assert collect_rows(published["batch_checks"]) == [
        (4, 1, False, 4, 2, 0, 2, datetime(2023, 5, 20, 8))
    ]
    assert collect_rows(published["undated_records"].select("created_at")) == [
        ("pending",)
    ]
    expected_invalid = [("attempt_type", None, None, 4), ("is_correct", None, 2.0, 2)]
    assert_same_rows(published["batch_invalid_values"], expected_invalid)
    header = spark.read.text(published.folders("batch_summary")).first().value
    assert header == "day,attempts,successes,unique_users"


@pytest.mark.parametrize(
    "added, expected",
    [
        ([], (2, 0, True)),
        ([(None, "2023-05-01 10:00:00", None, None)], (3, 1, False)),
        ([(None, "2023-05-01 10:00:00.0", None, "{}")], (3, 1, False)),
        ([(None, "2023-05-01 10:00:00", 1.0, None)], (3, 0, False)),
        (
            [(None, "2023-05-01 10:00:00", None, "{'created_at': 'soon'}")] * 2,
            (2, 0, True),
        ),
    ],
    ids=["unique", "copied", "respelled", "regraded", "time overridden"],
)
def test_batch_checks_detect_duplicates_with_null_keys(
    spark, table, tmp_path, added, expected
):
    # The passback parameters are synthetic.
    rows = [(user, "2023-05-01 10:00:00", None, None) for user in (None, "")] + added
    raw_df = table(
        "attempts_raw", rows, "user_id created_at is_correct passback_params"
    )
    attempts.attempts_etl(spark, {"attempts_raw": raw_df}, tmp_path)
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert snapshot["batch_checks"].first()[:3] == expected
    assert snapshot["attempts"].count() == 2


def test_quality_checks_run_per_extract_with_null_safe_exact_matching(
    spark, table, many_partitions
):
    noon = "2023-05-01 12:00:00"
    noon_ts = datetime(2023, 5, 1, 12)
    days = [datetime(2023, 5, day) for day in (1, 2, 3, 4)]
    # The invalid records are synthetic.
    rows = [
        *[("a", 2.0, "peek", noon, None, days[0])] * 3,
        *[
            ("a", float("nan"), "run", noon, params, days[1])
            for params in (None, "", "")
        ],
        *[(user, 1.0, "run", noon, None, days[2]) for user in ("a", "", None)],
        *[
            ("a", 1.0, "run", text, None, days[2])
            for text in (f"{noon}.0", f"{noon}.5", "soon")
        ],
        *[(None, None, None, None, None, days[3])] * 2,
        (None,) * 6,
    ]
    checks = attempts.attempts_quality_checks(
        spark, {"attempts_raw": table("attempts_raw", rows)}
    )
    expected = [
        (days[0], 3, 2, False, 3, 3, 0, 3, noon_ts),
        (days[1], 3, 1, False, 0, 0, 0, 0, noon_ts),
        (days[2], 6, 0, True, 0, 0, 1, 0, noon_ts.replace(microsecond=500_000)),
        (days[3], 2, 1, False, 2, 0, 2, 0, None),
        (None, 1, 0, True, 1, 0, 1, 0, None),
    ]
    assert_same_rows(checks, expected)
    empty_source = {"attempts_raw": table("attempts_raw", [])}
    assert attempts.attempts_quality_checks(spark, empty_source).isEmpty()


def test_empty_batch_passes_quality_checks(spark, table, tmp_path):
    attempts.attempts_etl(spark, {"attempts_raw": table("attempts_raw", [])}, tmp_path)
    checks = TableStore(spark, tmp_path).snapshot()["batch_checks"]
    assert collect_rows(checks) == [(0, 0, True, 0, 0, 0, 0, None)]


def test_upsert_updates_null_key_row_in_table_partitioned_by_id(spark, table, tmp_path):
    def load_batch(store_path, grade, day):
        created_at_values = ("2023-05-01 10:00:00", "soon", "soon", None)
        rows = [
            (None, created_at, grade, datetime(2023, 5, day))
            for created_at in created_at_values
        ]
        source = {"attempts_raw": table("attempts_raw", rows, RECORD_COLUMNS)}
        return attempts.upsert_attempts(spark, source, store_path, cutoffs=[])

    load_batch(tmp_path / "weekly", 0.0, 2)
    schema = TableStore(spark, tmp_path / "weekly").snapshot()["attempts"].schema
    with TableStore(spark, tmp_path / "by_id").change() as txn:
        txn.create("attempts", schema, "left(id, 1)", ["id"])
    for grade, day in [(0.0, 2), (1.0, 4), (0.0, 3)]:
        stored_df = load_batch(tmp_path / "by_id", grade, day)

    expected_id = sha256(b"19:2023-05-01 10:00:00---").hexdigest()
    assert collect_rows(stored_df.select("id", "is_correct")) == [(expected_id, 1.0)]
    snapshot = TableStore(spark, tmp_path / "by_id").snapshot()
    assert snapshot.read_partitions("attempts", [expected_id[0]]).count() == 1
    assert_same_rows(
        snapshot["unreadable_attempts"].select("created_text"), [("soon",), (None,)] * 3
    )


def test_upsert_writes_only_new_or_changed_attempts(spark, table, tmp_path):
    def load_and_count(day, *users):
        rows = [
            (user, "2023-05-01 10:00:00", 1.0, datetime(2023, 6, day)) for user in users
        ]
        source = {"attempts_raw": table("attempts_raw", rows, RECORD_COLUMNS)}
        attempts.upsert_attempts(spark, source, tmp_path, cutoffs=[])
        data_dirs = TableStore(spark, tmp_path).snapshot().folders("attempts")
        return spark.read.parquet(*data_dirs).count()

    assert [
        load_and_count(2, *"abcdef"),
        load_and_count(3, "a", "g"),
        load_and_count(3, "a", "g"),
        load_and_count(1, "b"),
    ] == [6, 8, 8, 8]


def test_nan_grade_sorts_highest_within_extract(spark, table):
    grades = (1.0, float("nan"))
    rows = [
        ("a", "2023-05-01 10:00:00", grade, datetime(2023, 5, 2)) for grade in grades
    ]
    summary = attempts.attempts_etl(
        spark, {"attempts_raw": table("attempts_raw", rows, RECORD_COLUMNS)}
    )
    assert collect_rows(summary) == [(date(2023, 5, 1), 1, 0, 1)]


def test_only_extracts_with_new_rows_are_scanned_for_undated_records(
    spark, table, tmp_path
):
    def load_and_get_undated(*records):
        rows = [(text, datetime(2023, 5, day)) for text, day in records]
        with TableStore(spark, tmp_path).change() as txn:
            record_undated(txn, table("attempts_raw", rows, "created_at pulled_at"))
        return sorted(row.created_at for row in txn["undated_records"].collect())

    assert load_and_get_undated(("a", 1), ("a", 1)) == ["a", "a"]
    assert load_and_get_undated(("unread", 1), ("unread", 1)) == ["a", "a"]
    assert load_and_get_undated(("unread", 1), ("unread", 1), ("b", 3)) == [
        "a",
        "a",
        "b",
    ]
    assert load_and_get_undated(("a", 1), ("a", 1), ("late", 1), ("b", 3)) == [
        "a",
        "a",
        "b",
        "late",
    ]


def test_failed_load_does_not_publish_summary(spark, source, tmp_path, monkeypatch):
    def fail_load(txn, batch):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(attempts, "load_attempts", fail_load)
        attempts.attempts_etl(spark, source, tmp_path)
    assert "batch_summary" not in TableStore(spark, tmp_path).snapshot()
    assert attempts.attempts_etl(spark, source, tmp_path).count() == 3


def test_approx_daily_and_monthly_user_counts_are_within_tolerance(spark, any_tables):
    users_by_period = defaultdict(list)
    for row in read_rows(any_tables, "attempts_raw"):
        if event_time := brute_force.parse_event_time(row["created_at"]):
            users_by_period["day", event_time.date()].append(row["user_id"])
            users_by_period["month", event_time.date().replace(day=1)].append(
                row["user_id"]
            )

    actual = attempts.approx_daily_attempt_users(spark, any_tables).collect()
    assert len(actual) == len(users_by_period)
    for grain, start, row_count, estimate in actual:
        assert row_count == len(users_by_period[grain, start])
        assert estimate == pytest.approx(
            len(set(users_by_period[grain, start]) - {None}), rel=0.05, abs=2
        )
