"""Check that retrying tasks that fail midway, e.g. on executor loss, does not change results."""

import pytest
from pyspark import TaskContext

from tests.support import assert_matches_sql
from tillmark import schemas
from tillmark.plans import (
    attempts,
    attempts_sql,
    profiling,
    profiling_sql,
    sheets,
    sheets_sql,
)
from tillmark.sources.tables import read_table


@pytest.fixture
def failing_source(spark, rough_tables):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    return {
        name: read_table(spark, rough_tables, name).mapInArrow(
            fail_on_first_attempt, schema
        )
        for name, schema in schemas.TABLES.items()
    }


@pytest.mark.parametrize(
    "report, sql",
    [
        (attempts.assign_attempt_ids, attempts_sql.NUMBERED_DELIVERIES),
        (profiling.negative_amounts, profiling_sql.NEGATIVE_AMOUNTS),
        (sheets.marketplace_load, sheets_sql.LOAD_REPORT),
    ],
    ids=["numbering", "counting", "loading"],
)
def test_task_retries_do_not_double_count_rows(
    spark, failing_source, rough_tables, report, sql
):
    assert_matches_sql(report(spark, failing_source), rough_tables, sql)
