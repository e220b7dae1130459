import pytest

from hoopmart.llm.passages import MatchConfig, deduplicate_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    generate_words,
    text,
)
from tests.support.shuffle_files import find_leaked_shuffle_files

PARAGRAPH = generate_words(10, 120)
PASSAGE_SEEDS = range(20, 60)


def edit_words_at(words: list[str], *positions: int) -> str:
    return " ".join(
        f"{word}!" if i in positions else word for i, word in enumerate(words)
    )


def make_text_with_passage(passage_seed: int, length: int, variant: int) -> str:
    return f"{text(1000 * passage_seed + variant, 40)} {text(passage_seed, length)} {text(-variant - passage_seed, 1)}"


CORPUS = {
    100: f"{text(11, 30)}\n{edit_words_at(PARAGRAPH)}\n{text(12, 30)}",
    101: f"{text(13, 30)}\n{edit_words_at(PARAGRAPH, 10, 30).upper().replace('É', 'é')}\nlast",
    102: edit_words_at(PARAGRAPH, 10, 30, 60, 100),
    103: edit_words_at(PARAGRAPH, *range(5, 120, 15)),
    104: f"{text(14, 200)}\n{text(15, 25)}",
    105: f"{text(16, 200)}\n{text(15, 25)}",
    106: f"{text(17, 40)}\nbetween\n{text(17, 40)}",
    107: text(18, 90),
    108: "\n".join(
        " ".join(generate_words(18, 90)[i : i + 9]) for i in range(0, 90, 9)
    ),
    110: "Two words",
    111: "two  WORDS",
    112: "words two",
    113: f"{text(70, 20)}\n{text(71, 20)}",
    114: f"{text(70, 20)}\n{text(71, 20)}",
    115: f"{text(75, 40)} first {text(72, 80)} first",
    116: f"{text(76, 40)} second {text(73, 4)} {text(72, 80)} {text(74, 4)} second",
    117: f"{text(77, 40)} third {text(73, 4)} {text(72, 80)} {text(74, 4)} third",
    **{
        1_000 * variant + seed: make_text_with_passage(seed, 51, variant)
        for seed in PASSAGE_SEEDS
        for variant in (1, 2)
    },
    **{
        5_000 + n: " ".join(replace_random_words(generate_words(19, 150), 1, n))
        for n in range(600)
    },
}


@pytest.fixture(scope="module")
def results(spark) -> list:
    return deduplicate_passages(
        create_documents_df(spark, [*EDGE_CASE_DOCS, *CORPUS.items()])
    ).collect()


@pytest.fixture(scope="module")
def cleaned(results) -> dict:
    return {row.doc_id: row for row in results}


def test_keeps_first_of_transitively_similar_paragraphs(cleaned):
    assert cleaned[100].text == CORPUS[100] and cleaned[100].n_repeats > 0
    assert cleaned[101].text == f"{text(13, 30)}\n\nlast"
    assert (cleaned[102].text, cleaned[102].class_id) == ("", 100)


def test_preserves_dissimilar_paragraphs_and_short_lines(cleaned):
    for doc_id in (103, 104, 105):
        assert tuple(cleaned[doc_id]) == (doc_id, doc_id, 0, 0, [], CORPUS[doc_id])


def test_removes_duplicate_within_document(cleaned):
    assert cleaned[106].text == f"{text(17, 40)}\nbetween\n"


def test_detects_duplicate_passage_with_different_line_breaks(cleaned):
    assert cleaned[107].removed_bytes == 0 and len(cleaned[108].text.split()) <= 50


def test_detects_every_embedded_51_word_passage(cleaned):
    for seed in PASSAGE_SEEDS:
        original = cleaned[1_000 + seed]
        duplicate = cleaned[2_000 + seed]
        assert original.removed_bytes == 0 and duplicate.class_id == original.doc_id
        ((start, end),) = duplicate.removed_spans
        text_bytes = CORPUS[duplicate.doc_id].encode()
        assert text_bytes[start:end].decode() in text(seed, 51)
        assert duplicate.text.encode() == text_bytes[:start] + text_bytes[end:]


def test_removes_entire_duplicate_passage(cleaned):
    assert cleaned[108].text == ""
    for seed in PASSAGE_SEEDS:
        ((start, end),) = cleaned[2_000 + seed].removed_spans
        assert text(seed, 51) in CORPUS[2_000 + seed].encode()[start:end].decode()


def test_removes_longest_span_shared_with_any_earlier_occurrence(cleaned):
    assert cleaned[115].text == CORPUS[115]
    assert (
        cleaned[116].text
        == f"{text(76, 40)} second {text(73, 4)}  {text(74, 4)} second"
    )
    assert cleaned[117].text == f"{text(77, 40)} third  third"


def test_deduplicates_short_documents(cleaned):
    assert all(cleaned[doc_id].text == CORPUS[doc_id] for doc_id in (110, 112, 113))
    assert [
        (cleaned[doc_id].text, cleaned[doc_id].class_id) for doc_id in (111, 114)
    ] == [("", 110), ("", 113)]


def test_keeps_one_of_many_near_duplicates(cleaned):
    assert [doc_id for doc_id in range(5_000, 5_600) if cleaned[doc_id].text] == [5_000]


def test_handles_edge_case_documents(results, cleaned):
    assert len(results) == len(EDGE_CASE_DOCS) + len(CORPUS)
    assert all(
        cleaned[doc_id].text == (dict(EDGE_CASE_DOCS)[doc_id] or "")
        for doc_id in (1, 2, 3, 6, 9, 10)
    )
    assert [row.removed_bytes for row in results if row.doc_id == 7] == [0, 0, 0]
    assert sorted(row.text for row in results if row.doc_id is None) == [
        "",
        text(3, 80),
    ]
    assert cleaned[8].text == "\n "
    assert 26 <= len(cleaned[-11].text.split()) <= 51


def test_cleans_up_shuffle_files_of_completed_steps(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, CORPUS[doc_id]) for doc_id in (100, 101, 115, 116)]
    )
    assert not find_leaked_shuffle_files(spark, lambda: deduplicate_passages(docs_df))


def test_handles_empty_corpus(spark):
    assert deduplicate_passages(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_lsh_banding_meets_target_recall(percent):
    bands, rows_per_band = MatchConfig(percent=percent).banding()
    assert (
        1 - (1 - (percent / 100) ** rows_per_band) ** bands >= 0.995
        and bands * rows_per_band <= 64
    )
