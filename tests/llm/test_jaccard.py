import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from hoopmart.llm import heavy_hitters, jaccard, jobs
from hoopmart.llm.corpus import read_table
from hoopmart.llm.jaccard import drop_near_duplicates, find_near_duplicates
from hoopmart.llm.overlap import (
    STRIPE_ENTRIES_CONFIG_KEY,
    find_components,
    link_similar_sets,
    count_overlaps,
)
from hoopmart.workspace import staging
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    find_connected_components,
    sort_rows,
    generate_words,
)
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.inspection import get_executed_plan


def cluster_by_brute_force(rows: list, words: int, percent: int) -> list[tuple]:
    shingles = [corpora.build_shingles(body, words) for _, body in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sort_rows(
        (
            rows[node][0],
            len(shingles[node]),
            min(
                (rows[m][0] for m in component if rows[m][0] is not None), default=None
            ),
            len(component),
            sum(node in edge for edge in edges),
        )
        for node, component in enumerate(find_connected_components(len(rows), edges))
    )


def make_boundary_corpus() -> list:
    """Generate edits, truncations and edit chains around similarity and size-class boundaries."""
    rng = random.Random(2)
    texts = []
    for seed in range(25):
        words = generate_words(
            100 + seed, rng.choice([3, 12, 22, 34, 66, 70, 130, 140])
        )
        for step in range(6):
            texts.append(words[: len(words) - rng.randrange(len(words) // 6 + 1)])
            words = replace_random_words(words, rng.randrange(3), 100 * seed + step)
    texts += [
        replace_random_words(generate_words(50, 150), rng.randrange(6), seed)
        for seed in range(80)
    ]
    texts += [
        generate_words(51, 100) + generate_words(200 + seed, seed) for seed in range(40)
    ]
    texts += [rng.choices("abc", k=rng.randrange(1, 200)) for _ in range(40)]
    rng.shuffle(texts)
    return [(100 + n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("words", "percent", "count"), [(3, 90, False), (5, 80, False), (3, 80, True)]
)
def test_tiled_similarity_join_matches_brute_force(
    spark, configure, words, percent, count
):
    configure({STRIPE_ENTRIES_CONFIG_KEY: "6000"})
    rows = [*EDGE_CASE_DOCS, *make_boundary_corpus()]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), words, percent, count_links=count
    )
    expected = [
        row[: len(result_df.columns)]
        for row in cluster_by_brute_force(rows, words, percent)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_job_matches_reference_sql_on_sample_data(spark, sample_folder):
    docs_df = read_table(spark, sample_folder, "documents")
    expected = corpora.run_sql(jobs.read_sql_definition("near_copy_groups"), docs_df)
    assert_results_equal(jobs.near_copy_groups(spark, sample_folder), expected)


def test_job_counts_edges_in_near_duplicate_chain(spark, tmp_path):
    words = generate_words(60, 110)
    rows = [
        *((n, " ".join(words[4 * n : 4 * n + 100])) for n in range(3)),
        (3, "alone"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = jobs.near_copy_groups(spark, str(tmp_path))
    actual = to_sorted_rows(groups_df, "doc_id", "component_id", "n_links")
    assert actual == [(0, 0, 1), (1, 0, 2), (2, 0, 1), (3, 3, 0)]


def test_keeps_one_row_per_cluster_and_all_blank_documents(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    duplicates = {EDGE_CASE_DOCS[4], EDGE_CASE_DOCS[9], EDGE_CASE_DOCS[10]}
    assert sort_rows(to_sorted_rows(deduped_df, "doc_id", "text")) == sort_rows(
        set(EDGE_CASE_DOCS) - duplicates
    )


def test_handles_empty_corpus(spark):
    assert (
        find_near_duplicates(create_documents_df(spark, []), count_links=True).count()
        == 0
    )


def test_edge_count_is_linear_for_large_cluster(spark, configure):
    configure({STRIPE_ENTRIES_CONFIG_KEY: "6000"})
    sets_df = spark.range(1_000).selectExpr(
        "id AS node",
        "array_append(sequence(-50L, -1L), id) AS items",
        "array(0L) AS blocks",
    )
    with staging(spark) as stage:
        edges = to_sorted_rows(
            link_similar_sets(stage, sets_df, 90), "node", "neighbour"
        )
    assert set(edges) == {(node, 0) for node in range(1_000)} and len(edges) < 1_200


@pytest.mark.parametrize("counters", [8, 1_000])
def test_frequent_ngrams_are_counted_exactly_without_a_join(
    spark, monkeypatch, counters
):
    find_candidates = partial(heavy_hitters.frequent_keys, counters=counters)
    monkeypatch.setattr(jaccard, "frequent_keys", find_candidates)
    rows = [(n, 1, [*range(n % 3 + 2), 100 + n // 2, 1_000 + n]) for n in range(300)]
    doc_freq = Counter(ngram for *_, prefix in rows for ngram in prefix)
    first_node = {ngram: n for n, _, prefix in reversed(rows) for ngram in prefix}
    expected = Counter(
        (n, 1, first_node[g])
        for n, _, prefix in rows
        for g in prefix
        if doc_freq[g] > 1
    )
    prefixes_df = spark.createDataFrame(
        rows, "node long, size_class int, prefix array<long>"
    )
    counts_df = jaccard._count_shared_ngrams(prefixes_df)
    assert "Join" not in get_executed_plan(counts_df)
    assert {row[:3]: row.ngrams for row in counts_df.collect()} == expected


def test_overlap_counts_match_matrix_product_with_sparse_and_dense_columns():
    rng = np.random.default_rng(1)
    density = np.repeat([0.005, 0.3], [2_000, 9_000])
    left, right = (
        rng.random((num_rows, len(density))) < density for num_rows in (120, 90)
    )
    overlaps = count_overlaps(np.nonzero(left), np.nonzero(right), (120, 90))
    assert np.array_equal(overlaps, left.astype(float) @ right.T)


def test_connected_components_are_merged_across_tasks(spark):
    edges_df = (
        spark.range(400)
        .filter("id <> 199")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    labels = to_sorted_rows(find_components(edges_df, links_per_task=100))
    assert (
        len(labels) == 401 and len({(node < 200, label) for node, label in labels}) == 2
    )
    assert labels[0][1] != labels[-1][1]
