import random

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows, collect_rows
from tillmark.llm import queries, simhash, vantage
from tillmark.llm.components import connected_components


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def make_edge_case_fingerprints():
    """Generate distinct fingerprints that cover Hamming search edge cases.

    Includes isolated points, pairs at and just above the distance threshold, a chain,
    a dense cluster, and values with identical low 32 bits.
    """
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(600)]
    values += [
        flip_random_bits(rng, value, 1 + n % 6) for n, value in enumerate(values[:400])
    ]
    for _ in range(150):
        values.append(flip_random_bits(rng, values[-1], 3))
    values += [flip_random_bits(rng, 0, rng.randint(0, 4)) for _ in range(500)]
    values += [rng.getrandbits(14) << 32 | 77 for _ in range(300)]
    return np.unique(np.array(values, np.uint64).view(np.int64)).tolist()


@pytest.mark.parametrize("max_distance, shard_size", [(3, 150), (0, 500), (5, 20_000)])
def test_vp_tree_components_match_brute_force(spark, max_distance, shard_size):
    values = make_edge_case_fingerprints()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    roots = connected_components(
        vantage.find_spanning_edges(df, max_distance, shard_size)
    )
    pairs = support.find_hamming_pairs(dict(zip(values, values)), max_distance)
    expected = support.find_component_roots(values, pairs)
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_shard_size_and_overlap_are_bounded(spark):
    df = spark.range(60_000).selectExpr("xxhash64(id) AS fingerprint")
    shards = (
        vantage.build_overlapping_shards(df, 3, 4000).groupBy("half", "shard").count()
    )
    sizes = [row["count"] for row in shards.collect()]
    assert max(sizes) < 2 * 4000
    assert sum(sizes) < 5 * 60_000


def test_components_are_merged_across_blocks(spark):
    nodes = random.Random(2).sample(range(-500, 500), 260)
    edges = list(zip(nodes[:100], nodes[1:101])) + [
        (nodes[101], node) for node in nodes[102:200]
    ]
    edges += (
        list(zip(nodes[200::2], nodes[201::2])) + edges[:5] + [(nodes[0], nodes[0])]
    )
    edges_df = spark.createDataFrame(edges, "a long, b long")
    expected = support.find_component_roots(nodes, edges)
    assert_same_rows(
        connected_components(edges_df, block_links=100),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    rows = read_rows(sample_tables, "documents")
    fingerprints = {row["doc_id"]: support.simhash(row["text"]) for row in rows}
    groups = support.find_component_roots(
        fingerprints, support.find_hamming_pairs(fingerprints, 3)
    )
    assert_same_rows(
        queries.simhash_groups(spark, str(sample_tables)).drop("component_size"),
        [
            (doc_id, f"{value:016x}", groups[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "A B C d", "a b c d", "x " * 70_000 + prose(1, 500)]
    df = documents(list(enumerate(texts)))
    fingerprints = dict(df.select("doc_id", simhash.fingerprint()).collect())
    assert [fingerprints[n] % 2**64 for n in range(len(texts))] == list(
        map(support.simhash, texts)
    )


def test_deduplication_keeps_one_row_per_group(documents, no_broadcasts):
    long_text = prose(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (7, None),
        (8, ""),
    ]
    rows += [(9, prose(2, 60)), (9, prose(3, 60)), (None, prose(4, 60))]
    df = with_clashing_columns(documents(rows), "key row fingerprint leads root")

    groups = simhash.find_near_duplicate_groups(df).select("doc_id", "component_id")
    assert_same_rows(
        groups,
        [
            (5, 3),
            (3, 3),
            (3, 3),
            (None, 3),
            (7, 7),
            (8, 7),
            (9, 9),
            (9, 9),
            (None, None),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[1], rows[4], *rows[6:]])


def test_empty_input_returns_no_groups(documents):
    assert collect_rows(simhash.find_near_duplicate_groups(documents([]))) == []


def test_unique_text_with_null_id_is_kept_despite_hash_collision(
    documents, colliding_words
):
    duplicate_text, unique_text = colliding_words
    deduped_df = simhash.drop_near_duplicates(
        documents([(1, duplicate_text), (None, duplicate_text), (None, unique_text)])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, duplicate_text), (None, unique_text)]
    )


def test_hot_key_is_partially_aggregated_before_shuffle(documents, no_broadcasts):
    rows = [(1, prose(1, 60)), *[(2, prose(1, 60))] * 500, (3, prose(3, 60))]
    deduped_df = simhash.drop_near_duplicates(documents(rows))
    assert "partial_first(row" in support.physical_plan(deduped_df)
    assert_same_rows(deduped_df.select("doc_id"), [(1,), (3,)])
