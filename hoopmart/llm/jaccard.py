"""An exact Jaccard similarity self-join of documents on their sets of word n-grams.

Pairwise overlaps are the product of the document-by-n-gram incidence matrix with its transpose.
Nearly all entries fall below the threshold, so set sizes are used to prune candidate pairs:

- Length filtering: similar sets have similar sizes, so a set is only compared with sets in the
  same or an adjacent size class.
- Prefix filtering: at threshold t, at most n - ceil(t n) of a set's n n-grams can be missing from
  a match. Under a global ordering, the first k n-grams that a matching pair shares are within that
  many plus k positions of the start of each set. Only those prefixes are shuffled. N-grams with
  the same first document form a block.
- Block pruning: as k is greater than 1, each side can drop nearly half of those k n-grams and still
  share a block with the other. It drops the blocks in which it has the fewest n-grams, so a shared
  passage alone does not generate candidates.

Identical sets are deduplicated first. N-grams are compared by their length and a 57-bit hash.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.arrays import Batches, lengths_to_offsets, to_list_array, shingle_sets
from hoopmart.llm.corpus import document_key, select_keyed_texts, map_batches, map_texts
from hoopmart.llm.heavy_hitters import frequent_keys, with_group_representatives
from hoopmart.llm.overlap import find_components, link_similar_sets
from hoopmart.operators.joins import join_dimension, sized
from hoopmart.workspace import Materializer, materialize, staging

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Extend each prefix by one n-gram per this many in the set. This determines k above.
_MARGIN = 12


def find_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Documents are linked if the Jaccard similarity of their shingles is at least ``percent``. Each
    connected component is identified by its smallest ``doc_id``, or null if all its ids are null.
    A text of fewer than ``words`` words is one shingle; a null text or one without words has no
    links. Repeated rows count as duplicates and each gets an output row. Extra columns are ignored,
    and empty input returns an empty result.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This requires
    comparing all distinct texts in a near-duplicate group, which finding components does not.
    """
    return _similarity_join(docs, words, percent, count_links).selectExpr(
        "key.doc_id",
        "n_shingles",
        "winner.doc_id AS component_id",
        "group_size AS component_size",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per component, the one with the smallest ``doc_id``, with all its columns."""
    duplicates = _similarity_join(docs, words, percent, count_links=False).filter(
        "group_size > 1"
    )
    keep_flags = sized(
        duplicates.selectExpr("key", "key = winner AS wins").distinct(), "near-copies"
    )
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    flagged = join_dimension(rows, keep_flags, ["key"], optional=True)
    representatives = flagged.filter("wins IS TRUE").dropDuplicates(["key"])
    return flagged.filter("wins IS NULL").unionByName(representatives).select("row.*")


def _similarity_join(
    docs: DataFrame, words: int, percent: int, count_links: bool
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word at least, and the similarity is 1 to 100 percent"
        )
    texts = select_keyed_texts(docs)
    with staging(docs.sparkSession) as stage:
        summaries = map_texts(
            texts,
            partial(_summarize_shingle_sets, words=words, percent=percent),
            "n_shingles long, digest string, prefix array<long>",
        )
        summaries = stage(summaries.withColumn("row", F.monotonically_increasing_id()))
        rows = stage(_with_nodes(stage, summaries))
        duplicates = sized(rows.filter("row <> node").select("row"), "equal-sets")
        blocks = stage(
            _assign_blocks(
                stage, summaries.join(duplicates, "row", "left_anti"), percent
            )
        )

        candidates = (
            rows.filter("row = node")
            .select("key", "node", "weight")
            .join(blocks, "node")
        )
        candidate_texts = join_dimension(
            texts, sized(candidates, "candidates"), ["key"]
        ).dropDuplicates(["node"])
        sets = map_texts(
            candidate_texts,
            lambda batch: [shingle_sets(batch, words)],
            "items array<long>",
        )
        links = link_similar_sets(stage, stage(sets.drop("key")), percent, count_links)

        labelled = join_dimension(rows, find_components(links), ["node"], optional=True)
        if count_links:
            link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
            labelled = join_dimension(labelled, link_counts, ["node"], optional=True)
            labelled = labelled.withColumn(
                "n_links", F.expr("coalesce(links, 0) + weight - 1")
            )
        labelled = stage(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        return materialize(
            with_group_representatives(stage, labelled, "component", "key"), "similar"
        )


def _summarize_shingle_sets(texts: pa.Array, words: int, percent: int) -> Sequence:
    """Return the size, digest and prefix of each text's shingle set."""
    sets = shingle_sets(texts, words)
    sizes = [len(items) for items in sets]
    return (
        sizes,
        [blake2b(items, digest_size=16).hexdigest() for items in sets],
        [
            items[: n * (100 - percent) // 100 + n // _MARGIN + 1]
            for items, n in zip(sets, sizes)
        ],
    )


def _with_nodes(stage: Materializer, summaries: DataFrame) -> DataFrame:
    """Map rows with identical shingle sets to one ``node``, with their row count as ``weight``."""
    rows = summaries.selectExpr(
        "row", "key", "n_shingles", "IF(n_shingles > 0, digest, string(row)) AS digest"
    )
    return with_group_representatives(stage, rows, "digest", "row").selectExpr(
        "row", "key", "n_shingles", "winner AS node", "group_size AS weight"
    )


def _assign_blocks(
    stage: Materializer, summaries: DataFrame, percent: int
) -> DataFrame:
    """Assign ``blocks`` to each candidate ``node`` so that every matching pair shares a block."""
    min_match_size = f"(n_shingles * {percent} + 99) DIV 100"
    size_classes = f"sequence(length(bin({min_match_size})), length(bin(n_shingles)))"
    prefixes = summaries.selectExpr(
        "row AS node", "prefix", f"explode({size_classes}) size_class"
    )
    hashed_prefix = F.expr("transform(prefix, ngram -> xxhash64(size_class, ngram))")
    shared_counts = _count_shared_ngrams(prefixes.withColumn("prefix", hashed_prefix))
    # A matching pair shares more prefix n-grams than this, whichever side it is computed from.
    overlap_bound = f"n_shingles * {percent} DIV {100 * _MARGIN} AS assured"
    node_window = Window.partitionBy("node", "size_class")
    members = stage(
        shared_counts.join(summaries.selectExpr("row AS node", overlap_bound), "node")
        .withColumn("in_all", F.sum("ngrams").over(node_window))
        .withColumn(
            "given_up", F.sum("ngrams").over(node_window.orderBy("ngrams", "winner"))
        )
        .filter("in_all > assured AND 2 * given_up > assured")
        .selectExpr("node", "xxhash64(size_class, winner) AS block")
    )
    shared_blocks = members.groupBy("block").count().filter("count > 1").select("block")
    members = join_dimension(members, shared_blocks, ["block"])
    return members.groupBy("node").agg(F.collect_set("block").alias("blocks"))


def _count_shared_ngrams(prefixes: DataFrame) -> DataFrame:
    """Count each prefix's shared ``ngrams`` by ``winner``, the smallest node containing them.

    Large near-duplicate groups consist of frequent n-grams, which are bounded in number. These are
    aggregated map-side, and only the remaining n-grams are exploded into rows.
    """
    frequent = frequent_keys(
        prefixes.selectExpr("explode(prefix) AS ngram"), "ngram"
    ).toArrow()
    count_frequent = partial(
        _count_frequent_ngrams, frequent=np.sort(frequent["ngram"].to_numpy())
    )
    partial_counts = map_batches(
        prefixes, count_frequent, "ngram long, node long, n long"
    ).groupBy("ngram")
    totals = partial_counts.agg(
        F.min("node").alias("winner"), F.sum("n").alias("n")
    ).filter("n > 1")
    hot, winners, _ = (
        column.to_numpy() for column in totals.toArrow().sort_by("ngram").columns
    )

    key_schema = "node long, size_class int"
    ngram_window = Window.partitionBy("ngram")
    non_hot_counts = (
        map_batches(
            prefixes,
            partial(_drop_hot_ngrams, hot=hot),
            f"{key_schema}, prefix array<long>",
        )
        .selectExpr("node", "size_class", "explode(prefix) AS ngram")
        .withColumns(
            {
                "winner": F.min("node").over(ngram_window),
                "n": F.count("*").over(ngram_window),
            }
        )
        .filter("n > 1")
        .selectExpr("node", "size_class", "winner", "1L AS ngrams")
    )
    count_hot = partial(_count_by_representative, hot=hot, winners=winners)
    counts = map_batches(
        prefixes, count_hot, f"{key_schema}, winner long, ngrams long"
    ).unionByName(non_hot_counts)
    return counts.groupBy("node", "size_class", "winner").agg(
        F.sum("ngrams").alias("ngrams")
    )


def _entries(batch: pa.RecordBatch, lookup: np.ndarray) -> pa.Table:
    """Explode prefixes to one row per ``ngram``; ``place`` is its index in ``lookup``, or null."""
    ngrams = batch["prefix"].flatten()
    rows = batch["prefix"].value_parent_indices()
    return pa.table(
        {"row": rows, "ngram": ngrams, "place": pc.index_in(ngrams, pa.array(lookup))}
    )


def _count_frequent_ngrams(
    batches: Batches, frequent: np.ndarray
) -> Iterator[Sequence]:
    for batch in batches:
        matched = _entries(batch, frequent).drop_null()
        matched = matched.append_column("node", batch["node"].take(matched["row"]))
        groups = matched.group_by("ngram", use_threads=False)
        counts = groups.aggregate([("node", "min"), ("node", "count")])
        yield [counts[name].to_numpy() for name in ("ngram", "node_min", "node_count")]


def _count_by_representative(
    batches: Batches, hot: np.ndarray, winners: np.ndarray
) -> Iterator[Sequence]:
    for batch in batches:
        matched = _entries(batch, hot).drop_null()
        matched = matched.append_column(
            "winner", pa.array(winners).take(matched["place"])
        )
        groups = matched.group_by(["row", "winner"], use_threads=False)
        counts = groups.aggregate([("ngram", "count")])
        rows, *value_columns = (
            counts[name].to_numpy() for name in ("row", "winner", "ngram_count")
        )
        yield batch["node"].take(rows), batch["size_class"].take(rows), *value_columns


def _drop_hot_ngrams(batches: Batches, hot: np.ndarray) -> Iterator[Sequence]:
    for batch in batches:
        entries = _entries(batch, hot)
        non_hot = entries.filter(entries["place"].is_null())
        offsets = lengths_to_offsets(
            np.bincount(non_hot["row"].to_numpy(), minlength=len(batch))
        )
        yield batch["node"], batch["size_class"], to_list_array(
            non_hot["ngram"].to_numpy(), offsets
        )
