from functools import partial

from pyspark.sql import functions as F

from hoopmart.llm import jobs
from hoopmart.llm.corpus import read_table
from hoopmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from hoopmart.llm.heavy_hitters import aggregate_hot_keys
from hoopmart.workspace import materialize
from tests.llm.corpora import EDGE_CASE_DOCS, create_documents_df, sort_rows, run_sql
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.inspection import get_executed_plan

SKEWED_DOCS = [(n, "hot" if n % 3 == 1 else f"text {n // 2}") for n in range(3_000)]


def test_job_matches_reference_sql_on_sample_data(spark, sample_folder):
    docs_df = read_table(spark, sample_folder, "documents")
    expected = run_sql(jobs.read_sql_definition("exact_copies"), docs_df)
    assert_results_equal(jobs.exact_copies(spark, sample_folder), expected)


def test_small_sketch_detects_hot_key_without_changing_results(spark):
    docs_df = create_documents_df(spark, SKEWED_DOCS)
    hot_keys_df = aggregate_hot_keys(
        partial(materialize, label="hot"), docs_df, "text", "doc_id", counters=20
    )
    assert ("hot", 1, 1_000) in to_sorted_rows(
        hot_keys_df
    ) and hot_keys_df.count() <= 20
    assert_results_equal(
        find_exact_duplicates(docs_df, counters=20),
        run_sql(jobs.read_sql_definition("exact_copies"), docs_df),
    )
    expected_df = find_exact_duplicates(docs_df).filter("kept")
    assert to_sorted_rows(
        drop_exact_duplicates(docs_df, counters=20), "doc_id"
    ) == to_sorted_rows(expected_df, "doc_id")


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\n b", "a\vb", " a b", "a\u00a0b", "A b", None, "", " "]
    result_df = find_exact_duplicates(create_documents_df(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in to_sorted_rows(result_df, "doc_id", "keep_id")
    ] == [0, 0, 0, 3, 4, 5, 6, 6, 8]


def test_keeps_one_row_per_group_and_prefers_non_null_id(spark):
    docs_df = create_documents_df(spark, [(5, "a"), (5, "a"), (None, "a"), (None, "b")])
    assert to_sorted_rows(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 5, 3, False),
        (5, 5, 3, False),
        (5, 5, 3, True),
    ]


def test_deduplicates_edge_cases_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    duplicates = [EDGE_CASE_DOCS[1], EDGE_CASE_DOCS[10]]
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(to_sorted_rows(deduped_df, "doc_id", "text")) == sort_rows(
        set(EDGE_CASE_DOCS) - set(duplicates)
    )
    assert deduped_df.filter(F.col("digest") != "digest").isEmpty()


def test_handles_empty_corpus(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        find_exact_duplicates(docs_df).count()
        == drop_exact_duplicates(docs_df).count()
        == 0
    )


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, sample_folder):
    plan = get_executed_plan(
        drop_exact_duplicates(read_table(spark, sample_folder, "documents"))
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan
