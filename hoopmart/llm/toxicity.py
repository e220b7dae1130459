"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon maps words to grammar symbols. It is seeded from short word lists; training on labelled
documents adds insults, as whole words or stems, and fits a weight for every term. Each match
contributes its term weight times the grammar's weight for its clause. The sum over a text,
normalised by the square root of its length, is the log odds of toxicity, up to a bias term.

Scoring is a single pass with no shuffle, and each score depends only on the document's text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm import arrays, word_lists
from hoopmart.llm.corpus import map_batches, map_texts, text_or_empty
from hoopmart.llm.grammar import Symbol, build_abuse_grammar
from hoopmart.workspace import Materializer, store_with_metrics, staging

MAX_TRAINING_DOCS = 20_000
MAX_LEARNED_TERMS = 1_000

# Sentinel term shared by all threat matches. It cannot collide with a real word.
THREAT_TOKEN = "<threat>"

# A stem is a word prefix of one of these lengths, written with a trailing asterisk.
_STEM_LENGTHS = (4, 5, 6)

_LISTED_WEIGHT, _PRIOR_BIAS = 3.0, -3.0

# Length normalisation has little effect on texts of up to about this many words.
_SHORT_TEXT_THRESHOLD = 50

# Candidate term thresholds: toxic document frequency, and lift relative to non-toxic texts.
_MIN_TEXTS, _MIN_LIFT = 3, 4

# The L1 penalty shrinks learned terms' weights towards 0; L2 shrinks every weight towards its prior.
_LASSO, _RIDGE = 0.3, 0.02
_COORDINATE_DESCENT_PASSES = 30

_FUNCTION_WORDS = {
    word: symbol
    for symbol, words in {
        Symbol.INTENSIFIER: word_lists.INTENSIFIERS,
        Symbol.VIOLENCE: word_lists.VIOLENCE,
        Symbol.INTENT: word_lists.INTENTS,
        Symbol.TARGET: word_lists.TARGETS,
        Symbol.NEGATION: word_lists.NEGATIONS,
        Symbol.REPORTING: word_lists.REPORTING,
        Symbol.CONTRAST: word_lists.CONTRASTS,
    }.items()
    for word in words
}

# Patterns for normalising Unicode punctuation to ASCII.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "…": ".",
    "[¡¿–—\u00a0\u202f]": " ",
}

_WORD_BYTE_MASK = np.array(
    [byte > 127 or chr(byte).isalnum() or chr(byte) == "'" for byte in range(256)]
)
_CLAUSE_END_MASK = np.isin(np.arange(256), list(b".!?;\n"))


def _default_lexicon_weights() -> dict[str, float]:
    return dict.fromkeys([THREAT_TOKEN, *word_lists.INSULTS], _LISTED_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for words, ``stem*`` terms and threats. The default model requires no training."""

    weights: Mapping[str, float] = field(default_factory=_default_lexicon_weights)
    bias: float = _PRIOR_BIAS


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched clause count ``n_clauses`` per row.

    Texts with no matches, including null or empty ones, get the minimum score. Null ids and duplicate
    rows are scored normally, other columns are ignored, and empty input produces empty output.
    """
    model = model or ToxicityModel()
    matcher = _Matcher(list(model.weights))
    weights = np.array([model.weights.get(term, 0.0) for term in matcher.terms])

    def score_batch(texts: pa.Array) -> Sequence:
        text_idx, clause_idx, term_idx, match_weights = matcher.matches(texts)
        log_odds = model.bias + np.bincount(
            text_idx, match_weights * weights[term_idx], len(texts)
        )
        _, first_match_idx = np.unique(clause_idx, return_index=True)
        return _sigmoid(log_odds), np.bincount(
            text_idx[first_match_idx], minlength=len(texts)
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_texts(texts, score_batch, "score double, n_clauses long")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_LEARNED_TERMS,
) -> ToxicityModel:
    """Fit a model on up to ``max_docs`` rows of ``labels (doc_id, toxic)``, sampled by id hash.

    Terms are counted on the cluster. Weights are fitted on the driver, using the sample's matches of
    the seed terms and up to ``max_terms`` candidates. Null labels are ignored. Identical texts are
    deduplicated and labelled toxic if any copy is. Returns the default model if there are no labels.
    """
    train_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    train_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_docs
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(train_labels), "doc_id"
    )
    with staging(docs.sparkSession) as stage:
        sample = stage(texts.groupBy("text").agg(F.max("toxic").alias("toxic")))
        seed_weights = _default_lexicon_weights()
        matcher = _Matcher(
            [*seed_weights, *_select_candidate_terms(stage, sample, max_terms)]
        )
        examples = map_texts(
            sample, matcher.features, "terms array<int>, amounts array<double>"
        )
        examples = examples.toArrow()
    prior = np.array([seed_weights.get(term, 0.0) for term in matcher.terms])
    weights, bias = _fit_weights(examples, prior)
    # Round to remove floating-point noise caused by nondeterministic summation order.
    term_weights = dict(zip(matcher.terms, weights.round(4).tolist()))
    return ToxicityModel(
        {term: w for term, w in term_weights.items() if w}, round(bias, 4)
    )


class _Matcher:
    """Matches the grammar against texts, treating words whose full form or stem is in ``terms`` as insults."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(dict.fromkeys([THREAT_TOKEN, *terms]))
        self._grammar = build_abuse_grammar()

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text, clause and term indices and the length-normalised weight of each match."""
        words, vocab_idx, forms = _tokenize(texts)
        term_idx = np.stack(
            [_lookup_indices(form, self.terms) for form in forms], axis=1
        )
        function_word_idx = _lookup_indices(forms[0], list(_FUNCTION_WORDS))
        fallback = np.where((term_idx >= 0).any(axis=1), Symbol.INSULT, Symbol.WORD)
        symbols = np.where(
            function_word_idx < 0,
            fallback,
            np.array(list(_FUNCTION_WORDS.values()))[function_word_idx],
        )
        term_idx[symbols != Symbol.INSULT] = [self.terms.index(THREAT_TOKEN)] + [
            -1
        ] * len(_STEM_LENGTHS)

        word_idx, clause_idx, weights = self._parse(words, symbols[vocab_idx])
        match_idx, form_idx = np.nonzero(term_idx[vocab_idx[word_idx]] >= 0)
        word_idx = word_idx[match_idx]
        text_idx = arrays.find_segment_indices(words.borders, word_idx)
        length_norm = np.sqrt(
            _SHORT_TEXT_THRESHOLD / (_SHORT_TEXT_THRESHOLD + words.counts[text_idx])
        )
        return (
            text_idx,
            clause_idx[match_idx],
            term_idx[vocab_idx[word_idx], form_idx],
            weights[match_idx] * length_norm,
        )

    def features(self, texts: pa.Array) -> Sequence:
        """Return sparse features per text: matched term indices and their summed match weights."""
        text_idx, _, term_idx, match_weights = self.matches(texts)
        pair_keys, pair_idx = np.unique(
            text_idx * len(self.terms) + term_idx, return_inverse=True
        )
        text_idx, term_idx = np.divmod(pair_keys, len(self.terms))
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return [
            arrays.to_list_array(values, offsets)
            for values in (term_idx, np.bincount(pair_idx, match_weights))
        ]

    def _parse(
        self, words: arrays.TokenizedTexts, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each match's word index, clause index and weight. Skip clauses with no insult or violent verb."""
        delimiters = np.flatnonzero(_CLAUSE_END_MASK.take(words.data))
        clause_offsets = arrays.sorted_unique(
            np.concatenate([delimiters, words.text_borders])
        )
        abusive_word_starts = words.starts[
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        ]
        candidate_clauses = arrays.sorted_unique(
            arrays.find_segment_indices(clause_offsets, abusive_word_starts)
        )

        def find_in_candidate_clauses(starts: np.ndarray) -> np.ndarray:
            first, end = (
                np.searchsorted(starts, clause_offsets[candidate_clauses + step])
                for step in (0, 1)
            )
            return arrays.concat_ranges(first, end - first)

        candidate_word_idx = find_in_candidate_clauses(words.starts)
        quotes = np.flatnonzero(words.data == ord('"'))
        # Ignore a quote right after terminal punctuation: the clause it closes has already ended.
        is_closing = np.isin(words.data[quotes - 1], list(b".!?"))
        quotes = quotes[~is_closing | np.isin(quotes, words.text_borders)]
        quotes = quotes[find_in_candidate_clauses(quotes)]
        markers = np.repeat(
            [Symbol.END, Symbol.QUOTE], [len(candidate_clauses), len(quotes)]
        )
        starts = np.concatenate(
            [
                clause_offsets[candidate_clauses],
                quotes,
                words.starts[candidate_word_idx],
            ]
        )
        order = np.argsort(starts, kind="stable")
        weights = self._grammar.weigh(
            np.concatenate([markers, symbols[candidate_word_idx]])[order]
        )
        word_idx = candidate_word_idx[order[weights > 0] - len(markers)]
        return (
            word_idx,
            arrays.find_segment_indices(clause_offsets, words.starts[word_idx]),
            weights[weights > 0],
        )


def _tokenize(
    texts: pa.Array,
) -> tuple[arrays.TokenizedTexts, np.ndarray, list[pa.Array]]:
    """Return the words, their vocabulary indices and the vocabulary's forms: whole words, then stems."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = arrays.TokenizedTexts(texts, _WORD_BYTE_MASK)
    vocab, vocab_idx = words.dictionary()
    vocab = pc.ascii_trim(vocab, "'").cast(pa.string())
    lengths = pc.utf8_length(vocab)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocab, 0, length), "*", ""
        )
        return pc.if_else(pc.greater_equal(lengths, length), stems, None)

    return words, vocab_idx, [vocab, *map(extract_stems, _STEM_LENGTHS)]


def _lookup_indices(values: pa.Array, vocab: list[str]) -> np.ndarray:
    return pc.index_in(values, pa.array(vocab, pa.string())).fill_null(-1).to_numpy()


def _select_candidate_terms(
    stage: Materializer, sample: DataFrame, limit: int
) -> list[str]:
    """Return the terms strongly overrepresented in toxic texts, most informative first."""
    count_columns = ("toxic_texts", "toxic_uses", "clean_uses")
    schema = ", ".join(["term string", *(f"{name} double" for name in count_columns)])
    sum_exprs = (F.sum(name).alias(name) for name in count_columns)
    terms = (
        map_batches(sample, _count_terms, schema)
        .dropna()
        .groupBy("term")
        .agg(*sum_exprs)
    )
    terms, totals = store_with_metrics(
        stage, terms, toxic=F.sum("toxic_uses"), clean=F.sum("clean_uses")
    )
    if not (totals["toxic"] and totals["clean"]):
        return []
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic_count = F.col("toxic_uses")
    clean_count = F.col("clean_uses")
    lift = toxic_count / base_rate / ((clean_count + 1) / (1 - base_rate))
    relevance = toxic_count * F.log(
        toxic_count / (toxic_count + clean_count + 1) / base_rate
    )
    candidates = terms.filter(
        (F.col("toxic_texts") >= _MIN_TEXTS) & (lift >= _MIN_LIFT)
    )
    return [
        row.term for row in candidates.orderBy(relevance.desc(), "term").take(limit)
    ]


def _count_terms(batches: arrays.Batches) -> Iterator[Sequence]:
    """Count term occurrences by label, capped at three per text so that no single text dominates."""
    for batch in arrays.slice_batches(batches):
        words, vocab_idx, forms = _tokenize(batch["text"])
        text_idx = np.arange(len(batch)).repeat(words.counts)
        for form in forms:
            encoded = pc.dictionary_encode(form, "encode")
            term_idx = encoded.indices.to_numpy().astype(np.int64)[vocab_idx]
            pair_keys, counts = np.unique(
                term_idx * len(batch) + text_idx, return_counts=True
            )
            term_idx, is_toxic = (
                pair_keys // len(batch),
                batch["toxic"].to_numpy()[pair_keys % len(batch)] > 0,
            )
            counts = np.minimum(counts, 3)
            sums = (
                np.bincount(term_idx, weights)
                for weights in (is_toxic, counts * is_toxic, counts * ~is_toxic)
            )
            yield [encoded.dictionary, *sums]


def _fit_weights(examples: pa.Table, prior: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights using coordinate descent.

    The L1 penalty drops terms made redundant by other terms, such as words from a heavily duplicated text.
    """
    is_toxic = examples["toxic"].to_numpy() > 0
    term_indices = pc.list_flatten(examples["terms"]).to_numpy()
    term_order = np.argsort(term_indices, kind="stable")
    row_indices = pc.list_parent_indices(examples["terms"]).to_numpy()[term_order]
    feature_values = pc.list_flatten(examples["amounts"]).to_numpy()[term_order]
    offsets = arrays.lengths_to_offsets(np.bincount(term_indices, minlength=len(prior)))
    weights, bias, log_odds = (
        prior.copy(),
        _PRIOR_BIAS,
        np.full(len(is_toxic), _PRIOR_BIAS),
    )

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray | float, penalty_gradient: float
    ) -> float:
        probability = _sigmoid(log_odds[rows])
        gradient = np.sum(values * (probability - is_toxic[rows])) + penalty_gradient
        hessian = np.sum(values**2 * probability * (1 - probability)) + _RIDGE
        return min(max(float(-gradient / hessian), -1.0), 1.0)

    for _ in range(_COORDINATE_DESCENT_PASSES):
        for term, (start, end) in enumerate(pairwise(offsets)):
            rows, values = row_indices[start:end], feature_values[start:end]
            penalty_gradient = _RIDGE * (weights[term] - prior[term]) + (
                0 if prior[term] else _LASSO
            )
            step = max(newton_step(rows, values, penalty_gradient), -weights[term])
            weights[term] += step
            log_odds[rows] += step * values
        step = newton_step(slice(None), 1.0, _RIDGE * (bias - _PRIOR_BIAS))
        bias += step
        log_odds += step
    return weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
