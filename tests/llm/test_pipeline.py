import corpus_pipeline
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows
from tillmark.llm.frames import write_scratch
from tillmark.llm.queries import read_table


def run_stages(spark, docs, sf_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_scratch(stage(spark, (results or [docs])[-1], str(sf_dir)), name)
        )
    assert all(result_df.dtypes == docs.dtypes for result_df in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, sample_tables):
    docs = read_table(spark, str(sample_tables), "documents")
    results = run_stages(spark, docs, sample_tables)
    filtered, deduped, decontaminated, mixed, _ = (
        dict(r.select("doc_id", "text").collect()) for r in results
    )

    low_quality_ids = {
        row["doc_id"]
        for row in read_rows(sample_tables, "labels")
        if not row["quality"]
    }
    assert not low_quality_ids & filtered.keys() and len(filtered) > 0.75 * docs.count()
    fingerprints = {doc_id: support.simhash(text) for doc_id, text in filtered.items()}
    component_roots = support.find_component_roots(
        fingerprints, support.find_hamming_pairs(fingerprints, 3)
    )
    assert deduped.keys() == set(component_roots.values())
    items = [tuple(row.values()) for row in read_rows(sample_tables, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduped.items()
        if support.compute_contamination(text, items)[1]
    }
    assert decontaminated == {
        doc_id: deduped[doc_id] for doc_id in deduped.keys() - contaminated_ids
    }
    assert mixed.keys() < decontaminated.keys() < deduped.keys() < filtered.keys()
    assert_same_rows(results[4].drop("slot", "shard"), results[3])
    assert_same_rows(corpus_pipeline.run(spark, str(sample_tables)), results[4])


def test_all_stages_handle_edge_case_rows_and_clashing_columns(
    spark, documents, sample_tables
):
    rows = [(n, prose(n % 40, 80), None, None) for n in range(50)] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    rows += [(None, prose(99, 30_000)), *rows[:3]]
    clashing_columns = "row key epoch block position finding shard kept"
    docs = with_clashing_columns(documents(rows), clashing_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, str(sample_tables))
        assert result_df.dtypes == docs.dtypes
        assert set() < set(result_df.collect()) <= set(docs.collect())
    assert corpus_pipeline.assign_shards(
        spark, docs, str(sample_tables)
    ).count() == len(rows)


def test_all_stages_handle_empty_input(spark, documents, sample_tables):
    assert run_stages(spark, documents([]), sample_tables)[-1].count() == 0
