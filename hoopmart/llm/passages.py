"""Deduplicate passages across the corpus using MinHash LSH on paragraphs.

Each line is a paragraph. Paragraphs that share a band of their MinHash signatures are compared by
the exact Jaccard similarity of their shingles, and similar ones are clustered into connected
components. The first paragraph of a component is kept; the rest are removed from their documents.

Paragraph matching misses passages that are pasted into the middle of a paragraph or wrapped
differently, so fixed-length excerpts are matched as well. Their start positions depend only on the
nearby words (winnowing: Schleimer, Wilkerson and Aiken, SIGMOD 2003), so all copies of a passage
contain the same excerpts. An excerpt is too short to be similar without being identical, so it
needs no banding. Identical paragraphs and excerpts are detected by a 64-bit digest. Texts too short
for excerpts are matched whole.

The outermost excerpts of a passage may not reach its boundaries. Excerpts near either end of a
removed span are therefore shifted outwards word by word, in every copy, and matched again.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm import arrays
from hoopmart.llm.corpus import select_keyed_texts, map_batches, map_texts
from hoopmart.llm.heavy_hitters import with_group_representatives
from hoopmart.llm.overlap import find_components, link_similar_sets
from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    measure_dimension,
    sized,
    union_by_name,
)
from hoopmart.workspace import Materializer, short_lived_shuffles, staging

_UNIT_FIELDS = "start int, stop int, word int, words int, digest long"
_UNITS_SCHEMA = (
    f"paragraphs array<struct<{_UNIT_FIELDS}, bands array<long>>>, "
    f"excerpts array<struct<{_UNIT_FIELDS}>>, short_texts array<struct<{_UNIT_FIELDS}>>"
)

_IS_DUPLICATE_SQL = "place.key <> winner.key OR place.start >= winner.stop"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for duplicate detection.

    Every duplicated passage longer than ``passage_words`` is detected in full. At half that length
    or less, only whole texts are matched. Paragraphs at the similarity threshold ``percent`` share
    an LSH bucket with probability ``recall``; more similar ones do so with higher probability.
    """

    passage_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.995
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not (0 < self.shingle_words <= self.unit_words and 0 < self.percent < 100):
            raise ValueError(
                "a shingle must fit half a passage, and the similarity is 1 to 99 %"
            )

    @property
    def unit_words(self) -> int:
        """The excerpt length and minimum paragraph length, in words."""
        return self.passage_words // 2 + 1

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows per band)``, using the longest bands that meet the target recall."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            n_bands = math.log1p(-self.recall) / math.log1p(
                -((self.percent / 100) ** rows_per_band)
            )
            if math.ceil(n_bands) * rows_per_band <= self.max_hashes:
                return math.ceil(n_bands), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def deduplicate_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first by ``doc_id`` and position.

    Besides ``doc_id`` and ``text``, the result has ``n_repeats``, the number of the row's
    paragraphs and excerpts that also occur elsewhere; ``class_id``, the smallest id of a document
    that retains one of those, defaulting to the row's own id; ``removed_bytes``; and
    ``removed_spans``, as UTF-8 byte offsets into the original text.

    Matching ignores ASCII case and the type of whitespace. A duplicate of a whole text is removed
    regardless of length. Duplicate rows are treated as one document and get identical results.
    Null text is returned as an empty string, null ids sort last, other columns are ignored, and
    empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    with short_lived_shuffles(docs.sparkSession), staging(docs.sparkSession) as stage:
        units = stage(
            map_texts(texts, partial(_extract_units, matching=matching), _UNITS_SCHEMA)
        )
        paragraphs, excerpts, short_texts = (
            _explode_units(units, unit_col) for unit_col in units.columns[1:]
        )
        components = _cluster_similar_paragraphs(stage, texts, paragraphs, matching)
        clustered = join_dimension(
            paragraphs.drop("bands"), components, ["digest"], optional=True
        )
        clustered = clustered.withColumn("digest", F.coalesce("component", "digest"))
        all_units = union_by_name(
            [stage(clustered.drop("component")), excerpts, short_texts]
        )
        repeated_units = stage(
            with_group_representatives(stage, all_units, "digest", "place").filter(
                "group_size > 1"
            )
        )
        shifted = _find_shifted_excerpts(stage, texts, repeated_units, matching)
        spans = sized(
            _cuts(
                repeated_units,
                with_group_representatives(stage, shifted, "digest", "place"),
            ),
            "cuts",
        )
    return _remove_spans(join_dimension(texts, spans, ["key"], optional=True))


def _explode_units(units: DataFrame, unit_col: str) -> DataFrame:
    location_cols = "key", "start", "stop"
    exploded = units.selectExpr("key", f"inline({unit_col})")
    return exploded.withColumn("place", F.struct(*location_cols)).drop(*location_cols)


def _cluster_similar_paragraphs(
    stage: Materializer, texts: DataFrame, paragraphs: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Map paragraph digests to components. LSH buckets sharing a minimum digest form one block."""
    band_entries = paragraphs.selectExpr("digest AS node", "explode(bands) AS band")
    collisions = with_group_representatives(stage, band_entries, "band", "node").filter(
        "node <> winner"
    )
    members = collisions.selectExpr("winner", "explode(array(node, winner)) AS node")
    blocks = stage(members.groupBy("node").agg(F.collect_set("winner").alias("blocks")))
    locations = filter_by_parent_keys(
        paragraphs.selectExpr("digest AS node", "place.*"), blocks, ["node"]
    )
    spans_agg = F.collect_list(F.struct("node", "start", "stop")).alias("wanted")
    candidate_spans = sized(
        locations.dropDuplicates(["node"]).groupBy("key").agg(spans_agg), "paragraphs"
    )

    extract_sql = f"transform(wanted, p -> struct(p.node AS node, {_byte_substring_sql('p.start', 'p.stop')} AS text))"
    candidates = join_dimension(texts, candidate_spans, ["key"]).selectExpr(
        f"inline({_bind_text_bytes(extract_sql)})"
    )
    shingle_sets = map_texts(
        candidates.dropDuplicates(["node"]).join(blocks, "node"),
        lambda paragraph_texts: [
            arrays.shingle_sets(paragraph_texts, matching.shingle_words)
        ],
        "items array<long>",
    )
    edges = link_similar_sets(stage, stage(shingle_sets), matching.percent)
    return find_components(edges).toDF("digest", "component")


def _find_shifted_excerpts(
    stage: Materializer,
    texts: DataFrame,
    repeated_units: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Find excerpts that overlap a removed excerpt and extend past its merged span, in all copies."""
    length = matching.unit_words
    doc_window = Window.partitionBy("key").orderBy("word")
    span_window = Window.partitionBy("key", "cut")
    duplicates = repeated_units.filter(_IS_DUPLICATE_SQL).selectExpr(
        "place.key", "digest", "word", "word + words AS past"
    )
    prev_max_end = F.max("past").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.col("word") - F.min("word").over(span_window)
    n_after = F.max("past").over(span_window) - F.col("past")
    min_shifts = (
        duplicates.withColumn("opens", F.col("word") > prev_max_end)
        .withColumn("cut", F.count_if("opens").over(doc_window))
        .withColumns(
            {
                "before": F.when(n_before < F.col("word"), n_before + 1),
                "after": n_after + 1,
            }
        )
        .filter(f"past - word = {length} AND least(before, after) < {length}")
        .groupBy("digest")
        .agg(F.min("before").alias("before"), F.min("after").alias("after"))
    )
    shifts = join_dimension(
        repeated_units.select("digest", "place.key", "word"), min_shifts, ["digest"]
    ).selectExpr(
        "key",
        f"""inline(array(struct(word - {length - 1} AS low, word - before AS high),
            struct(word + after AS low, word + {length - 1} AS high)))""",
    )
    shifts_agg = F.collect_set(F.struct("low", "high")).alias("shifts")
    texts_with_shifts = _join_texts(
        stage(shifts.filter("low <= high").groupBy("key").agg(shifts_agg)), texts
    )
    schema = f"key {dict(texts.dtypes)['key']}, excerpts array<struct<{_UNIT_FIELDS}>>"
    shifted = stage(
        map_batches(
            texts_with_shifts,
            partial(_extract_shifted_excerpts, matching=matching),
            schema,
        )
    )
    return _explode_units(shifted, "excerpts").select("digest", "place")


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join wide, materialized rows to their texts.

    If the set of text hashes is small enough, prefilter by it to avoid shuffling unrelated texts.
    """
    hashes, is_small = measure_dimension(
        df.select("key.text_hash").distinct(), "wanted-texts"
    )
    if is_small:
        texts = filter_by_parent_keys(
            texts.select("*", "key.text_hash"), hashes, ["text_hash"]
        )
    return join_dimension(texts.select("key", "text"), df.hint("merge"), ["key"])


def _cuts(units: DataFrame, shifted: DataFrame) -> DataFrame:
    """Return sorted ``starts`` and ``stops`` of the spans to remove, per document with a match."""
    canonical_id_sql = "winner.key.doc_id AS keeper"
    occurrences = units.filter(_IS_DUPLICATE_SQL).selectExpr(
        canonical_id_sql,
        "inline(array(struct(place, true AS lost), struct(winner AS place, false AS lost)))",
        "true AS counted",
    )
    boundary_matches = shifted.filter(_IS_DUPLICATE_SQL).selectExpr(
        canonical_id_sql, "place", "true AS lost"
    )
    # Only the rows counted in n_repeats need deduplicating.
    matches = union_by_name([occurrences.distinct(), boundary_matches]).select(
        "place.*", "keeper", "lost", "counted"
    )
    doc_window = Window.partitionBy("key").orderBy("start", "stop")
    removed_stop = F.when(F.col("lost"), F.col("stop"))
    prev_max_stop = F.max(removed_stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("reached", prev_max_stop)
        .withColumn("opens", F.expr("lost AND start > coalesce(reached, -2) + 1"))
        .groupBy("key")
        .agg(
            F.count("counted").alias("n_repeats"),
            F.min("keeper").alias("keeper"),
            F.expr("sort_array(collect_list(start) FILTER (WHERE opens)) AS starts"),
            F.expr("sort_array(collect_list(reached) FILTER (WHERE opens)) AS stops"),
            F.max(removed_stop).alias("last_stop"),
        )
        .withColumn(
            "stops", F.array_compact(F.array_append("stops", F.col("last_stop")))
        )
        .drop("last_stop")
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    gap_bounds_sql = "array_prepend(stops, 0), array_append(starts, octet_length(text))"
    retained_sql = _bind_text_bytes(
        f"zip_with({gap_bounds_sql}, (a, b) -> {_byte_substring_sql('a', 'b')})"
    )
    spans_sql = "zip_with(starts, stops, (a, b) -> named_struct('start', a, 'end', b))"
    return texts.selectExpr(
        "key.doc_id",
        "coalesce(keeper, key.doc_id) AS class_id",
        "coalesce(n_repeats, 0) AS n_repeats",
        f"coalesce(aggregate({spans_sql}, 0L, (sum, s) -> sum + s.end - s.start), 0) AS removed_bytes",
        f"coalesce({spans_sql}, array()) AS removed_spans",
        f"coalesce(array_join({retained_sql}, ''), text) AS text",
    )


def _bind_text_bytes(expression: str) -> str:
    """Build SQL binding the text's bytes to ``data``, so they are copied once, not per substring."""
    return f"transform(array(binary(text)), data -> {expression})[0]"


def _byte_substring_sql(start: str, stop: str) -> str:
    return f"string(substring(data, {start} + 1, {stop} - {start}))"


class _ShingledTexts:
    """Words and shingle hashes for a batch of texts, used to extract the units to match."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        self.words = arrays.TokenizedTexts(pc.ascii_lower(texts))
        self._hashes = self.words.hashes()
        self._shingle_words = shingle_words
        self.shingles = arrays.shingle_hashes(self._hashes, shingle_words)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.shingles)])

    def runs(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields: pa.Array
    ) -> pa.ListArray:
        """Build units grouped by text. Word ranges must be sorted and at least one shingle long."""
        digests = self._sums[ends - self._shingle_words + 1] - self._sums[starts]
        return self._listed(starts, ends, digest=digests.view(np.int64), **extra_fields)

    def whole_texts(self, max_words: int) -> pa.ListArray:
        """Build one unit for each text that has between 1 and ``max_words`` words."""
        is_short = (self.words.counts > 0) & (self.words.counts <= max_words)
        starts = self.words.borders[:-1][is_short]
        word_counts = self.words.counts[is_short]
        position_hashes = arrays.mix64(
            arrays.concat_ranges(0, word_counts).view(np.uint64)
        )
        combined_hashes = arrays.mix64(
            self._hashes[arrays.concat_ranges(starts, word_counts)] ^ position_hashes
        )
        digests = np.add.reduceat(
            combined_hashes, arrays.lengths_to_offsets(word_counts)[:-1]
        )
        return self._listed(starts, starts + word_counts, digest=digests.view(np.int64))

    def _listed(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields: Sequence
    ) -> pa.ListArray:
        words = self.words
        text_idx = arrays.find_segment_indices(words.borders, starts)
        fields = {
            "start": words.starts[starts] - words.text_borders[text_idx],
            "stop": words.ends[ends - 1] - words.text_borders[text_idx],
            "word": starts - words.borders[text_idx],
            "words": ends - starts,
            **extra_fields,
        }
        structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return arrays.to_list_array(structs, np.searchsorted(starts, words.borders))


def _extract_shifted_excerpts(
    batches: arrays.Batches, matching: MatchConfig
) -> Iterator[Sequence]:
    """Yield each text's excerpts that start within any of its ``[low, high]`` word ranges."""
    for batch in arrays.slice_batches(batches):
        shingled = _ShingledTexts(batch["text"], matching.shingle_words)
        words = shingled.words
        length = matching.unit_words
        text_idx = np.arange(len(batch)).repeat(
            batch["shifts"].value_lengths().to_numpy()
        )
        low, high = (field.to_numpy() for field in batch["shifts"].flatten().flatten())
        low = np.maximum(low, 0)
        high = np.minimum(high, words.counts[text_idx] - length)
        starts = arrays.concat_ranges(
            words.borders[text_idx] + low, np.maximum(high - low + 1, 0)
        )
        starts = arrays.sorted_unique(starts)
        yield batch["key"], shingled.runs(starts, starts + length)


def _extract_units(texts: pa.Array, matching: MatchConfig) -> Sequence:
    """Extract each text's paragraphs and excerpts, plus the whole text if it is short."""
    shingled = _ShingledTexts(texts, matching.shingle_words)
    words = shingled.words
    shingles = shingled.shingles
    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = arrays.sorted_unique(np.concatenate([line_breaks, words.borders]))
    is_long_enough = np.diff(line_offsets) >= matching.unit_words
    starts = line_offsets[:-1][is_long_enough]
    ends = line_offsets[1:][is_long_enough]
    shingle_counts = ends - starts - matching.shingle_words + 1
    bands = _lsh_band_keys(
        shingles[arrays.concat_ranges(starts, shingle_counts)],
        shingle_counts,
        *matching.banding(),
    )
    minimizers = _find_minimizers(shingles, words, matching.unit_words)
    return (
        shingled.runs(starts, ends, bands=bands),
        shingled.runs(minimizers, minimizers + matching.unit_words),
        shingled.whole_texts(2 * (matching.unit_words - 1)),
    )


def _lsh_band_keys(
    shingles: np.ndarray, shingle_counts: np.ndarray, n_bands: int, rows_per_band: int
) -> pa.ListArray:
    """Compute MinHash band keys for consecutive shingle segments sized by ``shingle_counts``."""
    starts = arrays.lengths_to_offsets(shingle_counts)[:-1]
    high_bits = (shingles >> 32).astype(np.uint32)
    low_bits = shingles.astype(np.uint32)
    multipliers = (
        arrays.mix64(np.arange(n_bands * rows_per_band, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    keys = np.tile(
        arrays.mix64(np.arange(n_bands, dtype=np.uint64)), (len(shingle_counts), 1)
    )
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(high_bits * multiplier + low_bits, starts)
        keys[:, i // rows_per_band] = arrays.mix64(
            keys[:, i // rows_per_band] ^ min_hashes
        )
    return arrays.to_list_array(
        keys.view(np.int64).ravel(), n_bands * np.arange(len(shingle_counts) + 1)
    )


def _find_minimizers(
    shingles: np.ndarray, words: arrays.TokenizedTexts, window_size: int
) -> np.ndarray:
    """Return word indices with the minimum shingle hash in a sliding window of excerpt starts."""
    window_mins = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        width += step
    window_starts = arrays.concat_ranges(
        words.borders[:-1], np.maximum(words.counts - 2 * (window_size - 1), 0)
    )
    return arrays.sorted_unique(window_mins[window_starts].astype(np.uint32)).astype(
        np.int64
    )
