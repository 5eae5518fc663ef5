import hashlib

import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    physical_plan,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import decontamination, queries

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORDS),
    (9, TWELVE_WORDS + " and on"),
    (9, "Short_Item!"),
    (3, "Été"),
    (None, "no id here"),
    (4, None),
    (5, "?!"),
    (10, TWELVE_WORDS),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"before {TWELVE_WORDS.upper().replace(' ', ', ')} after",
    "one two three four five six seven eight nine",
    "two one three four five six seven eight nine ten",
    "a short item, a short-item; item short",
    "été Été",
    "No id here",
    f"{prose(1, 100_000)} {TWELVE_WORDS} and on",
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("set_bytes", [decontamination.MAX_INDEX_BYTES, 400])
def test_contamination_matches_brute_force_with_single_or_split_index(
    documents, benchmark, set_bytes
):
    rows = [*enumerate(TEXTS), (None, TWELVE_WORDS), (None, TWELVE_WORDS)]
    docs = with_clashing_columns(documents(rows), "finding row items")
    result_df = decontamination.find_contamination(docs, benchmark, set_bytes=set_bytes)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"),
        [
            (doc_id, *support.compute_contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in rows
        ],
    )


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_tables, "benchmark")
    ]
    expected = []
    for row in read_rows(sample_tables, "documents"):
        num_words, num_hits, matched_ids = support.compute_contamination(
            row["text"], items
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected.append(
            (row["doc_id"], num_words, num_hits, len(matched_ids), digest, num_hits > 0)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, str(sample_tables)), expected
    )


def test_removes_contaminated_documents_or_spans(documents, benchmark):
    docs = documents(
        [(1, f"Keep: {TWELVE_WORDS}. So Été, too"), (2, "clean"), (3, None)]
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(clean_df)
    assert_same_rows(clean_df, docs.filter("doc_id > 1"))
    redacted_df = decontamination.cut_contaminated_spans(docs, benchmark)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("text"), [("Keep: . So , too",), ("clean",), (None,)]
    )


def test_handles_empty_documents_or_benchmark(documents, benchmark):
    assert (
        collect_rows(decontamination.find_contamination(documents([]), benchmark)) == []
    )
    docs = documents([(1, TWELVE_WORDS)])
    assert_same_rows(decontamination.drop_contaminated(docs, benchmark.limit(0)), docs)
