"""Jobs that run the operators on a folder with ``documents``, ``labels`` and ``conversations``.

Each job reads its whole table and reports on every row. Where a result, or its exact part, can be
expressed in plain SQL, the equivalent query is in ``sql/``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.corpus import read_table
from hoopmart.llm.credentials import DETECTORS, find_secrets
from hoopmart.llm.exact_dedup import find_exact_duplicates
from hoopmart.llm.jaccard import find_near_duplicates
from hoopmart.llm.language_model import score_documents
from hoopmart.llm.mixing import schedule_mix
from hoopmart.llm.packing import tokenize_and_split, pack_pieces
from hoopmart.llm.passages import deduplicate_passages
from hoopmart.llm.quality import evaluate_quality
from hoopmart.llm.toxicity import fit_toxicity, score_toxicity


def held_out(num_buckets: int) -> Column:
    """Return whether a row is held out from training, based only on its id. Null ids always are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0, F.lit(True)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out(5)))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under models trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    scores = score_documents(docs, training=docs.filter(~held_out(10)))
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and failed rules."""
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.withColumn("failed_rules", F.array_join("failed_rules", ","))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that also appear in an earlier document."""
    return deduplicate_passages(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, folder, "documents"))


def packing_manifest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_split(docs, tokenizer)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the representative kept for its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``, and count and hash the strong ones."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings(d.kind).alias(f"n_{d.kind}") for d in DETECTORS if d.strong),
        F.sha2(format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count at 90% word-trigram Jaccard similarity."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, words=3, percent=90, count_links=True)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position, if sampled, in a mix that down-weights the largest sources."""
    return schedule_mix(read_table(spark, folder, "documents"))


def read_sql_definition(name: str) -> str:
    """Read the named DuckDB query from ``sql/``."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
