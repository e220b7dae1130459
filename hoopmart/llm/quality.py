"""Document quality filters: threshold rules compiled into a single projection of built-in functions.

Requires no shuffle and no Python UDFs. Null or blank text has no words, so all its counts and
ratios are 0 and it fails the minimum length rule. Null ids and duplicate rows are evaluated
normally, other columns are ignored regardless of name, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.corpus import WORD, text_or_empty
from hoopmart.llm.word_lists import STOP_WORDS

REPEAT_WINDOW = 8

# Maps each ratio to its (numerator, denominator) counts. A rule can reference a ratio or a count.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_ratio": ("n_letterless_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that a document metric must satisfy."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


# Reject documents that are too short or too repetitive for any use case.
BASE_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("repeat_ratio", at_most=0.3),
)

PROSE_RULES = (
    QualityRule("mean_word_length", at_least=3, at_most=10),
    QualityRule("symbol_ratio", at_most=0.1),
    QualityRule("stop_word_ratio", at_least=0.02),
    QualityRule("letterless_ratio", at_most=0.3),
    QualityRule("capital_ratio", at_most=0.3),
    QualityRule("stutter_ratio", at_most=0.3),
    QualityRule("dup_line_ratio", at_most=0.5),
    QualityRule("bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_line_ratio", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    ``rules`` are applied in addition to the base rules.
    """
    return docs.select("doc_id", _build_quality_columns(rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, preserving all input columns."""
    evaluated = docs.select(
        F.struct("*").alias("row"), _build_quality_columns(rules, stop_words)
    )
    return evaluated.filter("kept").select("row.*")


def _build_quality_columns(
    rules: Sequence[QualityRule], stop_words: Sequence[str]
) -> Column:
    """Build all result columns in one generator expression, which blocks predicate pushdown."""
    text = text_or_empty()
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def evaluate(doc: Column) -> Column:
        counts = _counts(text, doc["words"], doc["lines"], stop_words)
        counts_struct = F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return _let(
            counts_struct, lambda bound_counts: _with_rule_results(bound_counts, rules)
        )

    return F.inline(F.array(_let(tokenized, evaluate)))


def _with_rule_results(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def get_metric(name: str) -> Column:
        if name not in RATIOS:
            return counts[name]
        numerator, denominator = RATIOS[name]
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    def check_rule(rule: QualityRule) -> Column:
        return F.when(
            ~get_metric(rule.measure).between(rule.at_least, rule.at_most), rule.measure
        )

    def get_failures(rule_set: Sequence[QualityRule]) -> Column:
        return F.array_compact(F.array(*map(check_rule, rule_set)))

    failures = get_failures([*BASE_RULES, *rules])
    return (
        counts.withField("base_failed", F.size(get_failures(BASE_RULES)) > 0)
        .withField("kept", F.size(failures) == 0)
        .withField("failed_rules", failures)
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    def count_where(values: Column, condition: Callable[..., Column]) -> Column:
        return F.size(F.filter(values, condition))

    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": count_where(
            words, lambda word: F.lower(word).isin(*stop_words)
        ),
        "n_letterless_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stutters": count_where(
            words, lambda word, index: word == F.get(words, index - 1)
        ),
        "n_bullet_lines": count_where(
            lines, lambda line: line.rlike(r"^\s*+[-*•‣▪]\s")
        ),
        "n_ellipsis_lines": count_where(
            lines, lambda line: _ends_with_ellipsis(F.rtrim(line, F.lit(" \t\r")))
        ),
    }


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``.

    Most texts short-circuit because their n-gram hashes are all distinct. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, slice() would copy the whole word array for every n-gram.
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["text"].isin(
                *(F.get(entries, index + offset)["text"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) + REPEAT_WINDOW > F.size(words), 0)
        .otherwise(
            _let(
                _let(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
