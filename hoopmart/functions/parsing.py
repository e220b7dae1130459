"""Parse feed strings into typed values. Malformed input yields null and never fails a job.

Spark's casts accept more than the feeds allow ("1e2", "2025-1-5", control characters), so each
cast is guarded by a regex for the expected format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?[0-9]+(\.[0-9]+)?\s*\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]\z"
_SCORE_PATTERN = r"\A *[0-9]{1,4} *- *[0-9]{1,4} *\z"
_MINUTES_PLAYED_PATTERN = r"\APT[0-9]{2}M[0-9]{2}\.[0-9]{2}S\z"


def read_number(text: Column, sql_type: str) -> Column:
    """Parse an optionally signed ``sql_type`` number. Decimals allow fractions, rounded half up."""
    pattern = _DECIMAL_PATTERN if sql_type.startswith("decimal") else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def read_date(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any time component."""
    return F.when(text.rlike(_DATE_PATTERN), text.substr(1, 10).try_cast("date"))


def read_clock(text: Column) -> Column:
    """Parse an M:SS or MM:SS game clock into seconds."""
    return F.when(
        text.rlike(_CLOCK_PATTERN),
        _number_before(text, ":") * 60 + _number_after(text, ":"),
    )


def read_seconds_played(text: Column) -> Column:
    """Parse a playing time such as "PT25M07.00S" into whole seconds."""
    minutes = text.substr(3, 2).try_cast("int")
    seconds = text.substr(6, 2).try_cast("int")
    return F.when(text.rlike(_MINUTES_PLAYED_PATTERN), minutes * 60 + seconds)


def is_score(text: Column) -> Column:
    """Check whether the text is a score in "away - home" format, with any spacing."""
    return text.rlike(_SCORE_PATTERN)


def split_score(score: Column) -> tuple[Column, Column]:
    """Split a score validated by :func:`is_score` into away and home points."""
    return _number_before(score, "-"), _number_after(score, "-")


def is_home(matchup: Column) -> Column:
    """Check whether a matchup is from the home team's perspective, e.g. "AAA vs. BBB"."""
    return matchup.contains("vs.")


def is_visiting(matchup: Column) -> Column:
    """Check whether a matchup is from the away team's perspective, e.g. "BBB @ AAA"."""
    return matchup.contains("@")


def _number_before(text: Column, separator: str) -> Column:
    return F.substring_index(text, separator, 1).try_cast("int")


def _number_after(text: Column, separator: str) -> Column:
    return F.substring_index(text, separator, -1).try_cast("int")
