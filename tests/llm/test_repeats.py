import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import queries, repeats
from tillmark.llm.run_index import RunLengthIndex

BYTE_STRINGS = st.lists(st.sampled_from(b"\0a\xff"), max_size=30).map(bytes)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(BYTE_STRINGS, st.integers(0, 1)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_matching_statistics_match_brute_force(entries, limit):
    strings, collections = zip(*entries)
    suffixes = [
        (data[i:], group) for data, group in entries for i in range(len(data) + 1)
    ]
    expected = []
    for position, (suffix, group) in enumerate(suffixes):
        others = (
            data
            for i, (data, other_group) in enumerate(suffixes)
            if i != position and other_group == group
        )
        longest_match = max(
            (len(commonprefix([suffix, other])) for other in others), default=0
        )
        expected.append(min(limit, longest_match))
    index = RunLengthIndex(strings, np.array(collections))
    assert index.matching_statistics(limit).tolist() == expected


def test_duplicates_do_not_increase_run_count():
    text = prose(1, 400).encode()
    single_index, duplicated_index = (
        RunLengthIndex([text] * n, np.zeros(n, int)) for n in (1, 50)
    )
    assert len(single_index.run_ends) == len(duplicated_index.run_ends)


def test_finds_matches_in_index_too_large_for_packed_sort_keys():
    rng = random.Random(1)
    strings = [rng.randbytes(1000) for _ in range(2200)]
    strings.append(b"<" + strings[5][100:600] + b">")
    matches = RunLengthIndex(strings, np.zeros(len(strings), int)).long_matches(400)
    assert list(zip(*matches)) == [(5, 100, 600), (2200, 1, 501)]


def assert_matches_brute_force(docs, rows, min_length, **options):
    result_df = repeats.remove_repeats(docs, min_length, **options)
    expected = support.remove_repeated_substrings(
        [text for _, text in rows], min_length
    )
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        [
            (doc_id, *expected_values)
            for (doc_id, _), expected_values in zip(rows, expected)
        ],
    )


def test_handles_boundary_lengths_overlaps_and_edge_case_rows(documents):
    def make_text(seed, size):
        return "".join(random.Random(seed).choices("abcdefgh", k=size))

    exact = make_text(1, 400)
    short = make_text(2, 399)
    split = make_text(3, 500)
    inner = make_text(4, 450)
    long = make_text(5, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        exact,
        f"<{exact}>",
        f"[{short}]",
        f"({short})",
        split[:250],
        split[250:],
    ]
    texts += [
        split,
        f"{inner}-{inner}",
        "z" * 400,
        "y" * 401,
        "xw" * 201,
        "é" * 199 + "è",
    ]
    texts += [
        long,
        long[32_500:33_100],
        long[-400:],
        f"é{make_text(6, 399)}",
        f"©{make_text(6, 399)}",
    ]
    rows = [
        *enumerate(texts),
        (50, make_text(7, 500)),
        (50, make_text(7, 500)),
        (50, make_text(8, 500)),
    ]
    rows.append((None, exact))
    docs = with_clashing_columns(documents(rows), "key data row ranges kept_bytes")
    assert_matches_brute_force(docs, rows, 400)


def test_distinguishes_null_id_texts_with_colliding_hashes(documents, colliding_words):
    first, second = colliding_words
    rows = [(None, first), (None, second), (1, first)]
    assert_matches_brute_force(documents(rows), rows, 400)


@pytest.mark.parametrize("home_bytes", [repeats.BUCKET_BYTES, 3000])
def test_handles_large_near_duplicate_clusters(documents, no_broadcasts, home_bytes):
    rng, base = random.Random(1), prose(1, 60)
    edit_offsets = (rng.randrange(len(base)) for _ in range(300))
    texts = [
        f"{base[:offset]}{n}{base[offset:]}" for n, offset in enumerate(edit_offsets)
    ]
    texts += [
        f"{prose(n, 9)} a common line of text {prose(n % 190, 9)}" for n in range(200)
    ]
    rows = list(enumerate(texts + [prose(2, 40)] * 200))
    assert_matches_brute_force(documents(rows), rows, 40, home_bytes=home_bytes)


def test_sample_corpus_matches_brute_force(spark, data_root):
    rows = read_rows(data_root / "sf0.001", "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, support.remove_repeated_substrings([r["text"] for r in rows], 400)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.001")), expected
    )


def test_empty_input_returns_no_rows(documents):
    assert collect_rows(repeats.remove_repeats(documents([]))) == []
