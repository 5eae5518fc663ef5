"""Tasks that die halfway and are run again, as when an executor is lost, change no result."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows
from tillmark.llm import mixing, quality_rules, repeats, simhash
from tillmark.llm.queries import read_table


@pytest.mark.parametrize(
    "operator",
    [
        quality_rules.drop_low_quality,
        simhash.drop_near_duplicates,
        repeats.remove_repeats,
        mixing.mix_sources,
    ],
    ids=lambda operator: operator.__name__,
)
def test_a_retried_scan_is_counted_once(spark, data_root, operator):
    def die_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert_same_rows(
        operator(docs.mapInArrow(die_on_first_attempt, docs.schema)), operator(docs)
    )
