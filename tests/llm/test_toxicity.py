"""Tests for toxicity scoring. The insults and threats in this file are synthetic test data."""

import pytest

from hoopmart.llm import jobs
from hoopmart.llm.corpus import read_table
from hoopmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import EDGE_CASE_DOCS, create_documents_df, text
from tests.support.compare import to_sorted_rows

PLAIN = "he is an idiot"
AIMED = "you are an idiot"
CLEAN = "you are a friend"

# In each pair, the first text must score higher than the second.
MORE_TOXIC_PAIRS = [
    (PLAIN, CLEAN),
    (AIMED, PLAIN),
    ("he, an utter idiot", PLAIN),
    (AIMED, "you aren’t an idiot"),
    (PLAIN, "he said an idiot"),
    (AIMED, 'x\n"you are an idiot"'),
    (AIMED, "« tu es un idiot »"),
    ("no. you are an idiot", PLAIN),
    ("not nice but you idiot", PLAIN),
    ('"hello." you are an idiot', PLAIN),
    (AIMED, "you are. An idiot"),
    ("I will kill you", AIMED),
    ("ich werde dich töten", AIMED),
    (AIMED, "I will never hurt you"),
]
NON_TOXIC_TEXTS = [
    "I will kill the process",
    "these shoes hurt you",
    "scumble the paint",
    "",
]


@pytest.fixture(scope="module")
def scores(spark) -> dict[str, float]:
    texts = sorted(
        {
            *NON_TOXIC_TEXTS,
            *(doc_text for pair in MORE_TOXIC_PAIRS for doc_text in pair),
        }
    )
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(texts), partitions=1)
    )
    return {
        texts[doc_id]: score
        for doc_id, score in to_sorted_rows(scored_df, "doc_id", "score")
    }


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.mark.parametrize(("harsh", "mild"), MORE_TOXIC_PAIRS)
def test_score_depends_on_clause_context(scores, harsh, mild):
    assert scores[harsh] > scores[mild] + 0.02


def test_threat_requires_intent_and_target(scores):
    assert {scores[doc_text] for doc_text in NON_TOXIC_TEXTS} == {scores[CLEAN]}
    assert scores[CLEAN] < 0.1 and scores[AIMED] > 0.9


def test_learned_stem_generalizes_to_unseen_forms(spark):
    rows = [
        (n, text(n, 60) + f" zorgle{n}a zorgle{n}b" * (n % 4 == 0)) for n in range(200)
    ]
    labels_df = create_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(150)))
    model = fit_toxicity(create_documents_df(spark, rows), labels_df)
    toxic_df = score_toxicity(create_documents_df(spark, rows[150:]), model).filter(
        "score >= 0.5"
    )
    assert to_sorted_rows(toxic_df, "doc_id") == [(n,) for n in range(152, 200, 4)]


def test_classifies_held_out_documents(spark, large_folder):
    scored_df = jobs.toxicity_scores(spark, large_folder).filter("held_out")
    # Some low-quality documents are labelled toxic even though no abusive words remain in them.
    high_quality_labels_df = read_table(spark, large_folder, "labels").filter(
        "quality = 1"
    )
    outcomes = to_sorted_rows(
        scored_df.join(high_quality_labels_df, "doc_id"), "toxic", "predicted"
    )
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 20 * max(false_negatives, false_positives, 1)


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCS)
    labels_df = create_labels_df(
        spark, [(1, 0), (2, None), (None, 1), (7, 0), (7, 1), (9, 0)]
    )
    model = fit_toxicity(docs_df, labels_df)
    actual = to_sorted_rows(score_toxicity(docs_df, model), "score", "n_clauses")
    assert (
        len(actual) == len(EDGE_CASE_DOCS)
        and len(set(actual)) == 1
        and 0 < actual[0][0] < 1
    )


def test_handles_empty_labels_and_empty_corpus(spark):
    assert (
        fit_toxicity(
            create_documents_df(spark, EDGE_CASE_DOCS), create_labels_df(spark, [])
        )
        == ToxicityModel()
    )
    assert score_toxicity(create_documents_df(spark, [])).count() == 0
