"""Score documents with a context-mixing model and an exact unigram baseline.

The baseline's vocabulary grows with the corpus, so it stays in a DataFrame. Only words above a
fixed share of all tokens are broadcast, which bounds their number; the rest are joined.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm import arrays
from hoopmart.llm.context_mixing import SLOT_BITS, code_lengths, fit_context_mixing
from hoopmart.llm.corpus import select_keyed_texts, map_batches, map_texts
from hoopmart.operators.joins import join_dimension
from hoopmart.workspace import (
    materialize,
    store_with_metrics,
    short_lived_shuffles,
    staging,
)

# Additive smoothing: the baseline adds this to the count of every token, seen or unseen.
SMOOTHING = 0.1

# Broadcast words with a relative frequency of at least 1 / MAX_COMMON_WORDS, up to the byte limit.
MAX_COMMON_WORDS = 2**22
_MAX_COMMON_BYTES = 16

# End-of-text token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""

_SLICE_BYTES = 4 * arrays.SLICE_BYTES


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    slot_bits: int = SLOT_BITS,
    max_common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Score each row of ``docs`` with models trained on all of ``training``.

    ``score`` is the text's log10 probability under the context-mixing model, and ``bits_per_byte``
    is its code length per byte. ``base_score`` is the log10 probability under a smoothed unigram
    model, whose tokens are the ASCII-lowercased words plus one end token. Of a text's ``n_tokens``,
    ``n_known`` occur in the training data, which has ``train_tokens`` tokens in total. A null or
    blank text contains only the end token.

    Duplicate rows and rows with a null id each count once in training and scoring. Extra columns
    are ignored. Either input may be empty; an untrained model uses 8 bits per byte.
    """
    texts = select_keyed_texts(docs)
    with short_lived_shuffles(docs.sparkSession):
        baseline = _compute_unigram_scores(texts, training, max_common_words)
        encoded_lengths = code_lengths(texts, fit_context_mixing(training, slot_bits))
    return join_dimension(encoded_lengths, baseline, ["key"], optional=True).select(
        "key.doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _compute_unigram_scores(
    texts: DataFrame, training: DataFrame, max_common_words: int
) -> DataFrame:
    spark = texts.sparkSession
    with staging(spark) as stage:
        counts = map_batches(
            select_keyed_texts(training).drop("key"), _count, "token string, n long"
        )
        counts = counts.groupBy("token").agg(F.sum("n").alias("n"))
        vocabulary, totals = store_with_metrics(
            stage,
            counts,
            tokens=F.expr("coalesce(sum(n), 0)"),
            ends=F.coalesce(
                F.max(F.when(F.col("token") == _END_TOKEN, F.col("n"))), F.lit(0)
            ),
            distinct=F.count("*"),
        )
        common_words = vocabulary.filter(
            F.col("n") >= totals["tokens"] / max_common_words
        )
        common_words = common_words.filter(F.octet_length("token") <= _MAX_COMMON_BYTES)
        broadcast_words = spark.sparkContext.broadcast(
            common_words.toArrow().combine_chunks()
        )
        partial_scores = map_texts(
            texts,
            lambda batch: _score_common_words(
                batch, broadcast_words.value, totals["ends"]
            ),
            "n_tokens long, n_known long, gain double, rare array<string>",
        )
        partial_scores = stage(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        broadcast_words.destroy()

        rare_words = join_dimension(
            partial_scores.selectExpr("row", "explode(rare) AS token"),
            vocabulary,
            ["token"],
        )
        rare_scores = rare_words.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("rare_gain"),
        )
        unseen_log_prob = math.log10(
            SMOOTHING / (totals["tokens"] + SMOOTHING * (totals["distinct"] + 1))
        )
        joined = partial_scores.join(rare_scores, "row", "left").fillna(
            0, ["rare_known", "rare_gain"]
        )
        scores = joined.select(
            "key",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
            (
                F.col("n_tokens") * unseen_log_prob + F.col("gain") + F.col("rare_gain")
            ).alias("base_score"),
        )
        return materialize(scores.dropDuplicates(["key"]), "unigram-scores")


def _count(batches: arrays.Batches) -> Iterator[Sequence]:
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        unique_words, word_ids = arrays.TokenizedTexts(
            pc.ascii_lower(batch["text"])
        ).dictionary()
        yield unique_words, np.bincount(word_ids)
        yield [_END_TOKEN], [len(batch)]


def _score_common_words(
    texts: pa.Array, common_words: pa.Table, end_token_count: int
) -> Sequence:
    """Return each text's token count, known-token count, log10 gain and remaining rare words.

    The known-token count and the gain over unseen tokens cover only common words and the end token.
    """
    words = arrays.TokenizedTexts(pc.ascii_lower(texts))
    unique_words, word_ids = words.dictionary()
    common_indices = arrays.find_indices(
        unique_words.cast(common_words["token"].type), common_words["token"]
    )
    counts = (
        common_words["n"]
        .take(pa.array(common_indices, mask=common_indices < 0))
        .fill_null(0)
        .to_numpy()
    )
    text_indices = np.arange(len(texts)).repeat(words.counts)
    rare_indices = np.flatnonzero((counts == 0)[word_ids])
    offsets = np.searchsorted(rare_indices, words.borders)
    gains = np.bincount(
        text_indices, np.log10(1 + counts / SMOOTHING)[word_ids], len(texts)
    )
    return (
        words.counts + 1,
        words.counts - np.diff(offsets) + (end_token_count > 0),
        gains + math.log10(1 + end_token_count / SMOOTHING),
        arrays.to_list_array(unique_words.take(word_ids[rare_indices]), offsets),
    )
