import corpus_pipeline
from hoopmart.workspace import staging
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    replace_random_words,
    generate_words,
    text,
)
from tests.support.compare import to_sorted_rows

# IDs divisible by three belong to one source, which is much larger than the others.
CLEAN_DOCS = [(n, text(n, 400)) for n in [*range(300, 330), *range(330, 1_500, 3)]]
LOW_QUALITY_DOCS = [(2_000, "buy now " * 50)]
DUPLICATE_DOCS = [(2_001, text(301, 400).replace(" ", "  "))]
NEAR_DUPLICATE_DOCS = [
    (2_002, " ".join(replace_random_words(generate_words(302, 400), 4, seed=1)))
]


def test_each_stage_removes_expected_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            *NEAR_DUPLICATE_DOCS,
        ],
    )
    columns = docs_df.columns
    remaining_ids = [{doc_id for (doc_id,) in to_sorted_rows(docs_df, "doc_id")}]
    with staging(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == columns
            docs_df = materialize(stage(spark, docs_df, "unused"))
            remaining_ids.append(
                {doc_id for (doc_id,) in to_sorted_rows(docs_df, "doc_id")}
            )
    low_quality, duplicates, near_duplicates, sampled_out, not_packed = (
        a - b for a, b in zip(remaining_ids, remaining_ids[1:])
    )
    assert low_quality == {1, 2, 3, 4, 5, 6, 10, -11, 2_000}
    assert (duplicates, near_duplicates, not_packed) == ({2_001}, {8, 2_002}, set())
    assert len(sampled_out) > 100 and all(doc_id % 3 == 0 for doc_id in sampled_out)


def test_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
