import random
from collections import Counter

import pytest

from hoopmart.llm import jobs
from hoopmart.llm.corpus import WORD, read_table
from hoopmart.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    generate_words,
    read_sample_rows,
    text,
    split_words,
)
from tests.support.compare import to_sorted_rows
from tests.support.inspection import get_executed_plan

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(doc_text: str | None) -> tuple:
    words = split_words(doc_text, lower=False)
    lines = [line for line in (doc_text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in doc_text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_python_reference(spark, sample_folder):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(random_texts),
        *read_sample_rows(sample_folder, "documents", "doc_id", "text"),
    ]
    actual = to_sorted_rows(
        evaluate_quality(create_documents_df(spark, rows)), "doc_id", *BASE_COLUMNS
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *counted(doc_text)) for doc_id, doc_text in rows
    )


def test_each_rule_rejects_only_documents_that_violate_it(spark):
    # Synthetic texts, each deliberately corrupted to fail one rule.
    words = generate_words(1, 60)
    lines = [" ".join(words[i : i + 6]) for i in range(0, 60, 6)]
    failing_texts = {
        "n_words": " ".join(words[:19]),
        "repeat_ratio": " ".join(words[:50] + words[:9]),
        "mean_word_length": " ".join(
            word * 3 if len(word) > 3 else word for word in words
        ),
        "symbol_ratio": " ".join(
            word + "#" if len(word) > 3 else word for word in words
        ),
        "stop_word_ratio": " ".join(word for word in words if len(word) > 3),
        "letterless_ratio": " ".join(
            f"{word} {1000 + n}" for n, word in enumerate(words)
        ),
        "capital_ratio": " ".join(words).upper(),
        "stutter_ratio": " ".join(f"{word} {word}" for word in words),
        "dup_line_ratio": "".join(f"{line}\nhome\nmenu\n" for line in lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    boundary_texts = [" ".join(words[:20]), " ".join(words[:51] + words[:9])]
    quality_df = evaluate_quality(
        create_documents_df(
            spark, enumerate([*failing_texts.values(), *boundary_texts])
        )
    )
    verdicts = [
        row[1:] for row in to_sorted_rows(quality_df, "doc_id", "kept", "failed_rules")
    ]
    assert verdicts == [
        *((False, [rule]) for rule in failing_texts),
        (True, []),
        (True, []),
    ]


def test_handles_very_long_document(spark):
    words = generate_words(1, 500_000)
    quality_df = evaluate_quality(
        create_documents_df(spark, [(1, " ".join(words + words[:100]))])
    )
    assert to_sorted_rows(quality_df, "n_words", "n_repeat_words", "kept") == [
        (500_100, 200, True)
    ]


def test_applies_custom_rules(spark):
    docs_df = create_documents_df(spark, [(1, text(1, 30)), (2, text(2, 31))])
    assert to_sorted_rows(
        drop_low_quality(docs_df, [QualityRule("n_words", at_most=30)]), "doc_id"
    ) == [(1,)]


def test_verdicts_match_labels(spark, sample_folder):
    labelled_df = jobs.quality_verdicts(spark, sample_folder).join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        to_sorted_rows(labelled_df.filter("n_words >= 20"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.02 * confusion_matrix.total()
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_DOCS, [None, None, 7, 7, 7, 8, 9]), ([], [])]
)
def test_filter_leaves_passing_rows_unchanged(spark, rows, kept):
    docs_df = create_documents_df(spark, rows)
    assert drop_low_quality(docs_df).columns == docs_df.columns
    assert to_sorted_rows(drop_low_quality(docs_df), "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in kept
    ]


def test_plan_splits_text_once_without_shuffles_or_udfs(spark, sample_folder):
    plan = get_executed_plan(
        drop_low_quality(read_table(spark, sample_folder, "documents"))
    )
    assert plan.count(f"{WORD}, 0)") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
