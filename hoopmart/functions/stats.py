"""Basketball statistics. Nulls propagate unless a function documents otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTAGE_TYPE = "decimal(7,2)"

REGULAR_PERIODS = 4
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300


def shooting_pct(made: Column, attempted: Column) -> Column:
    """Return made / attempted, rounded half up to two decimals, or null for zero attempts.

    Scaling before dividing keeps the rounding exact: a tie then ends in .5, which a double
    represents exactly (23 of 40 gives 57.5, not 57.4999...).
    """
    hundredths = F.round(F.try_divide(made * 100.0, attempted))
    return (hundredths / 100).try_cast(PERCENTAGE_TYPE)


def rebounds(offensive: Column, defensive: Column) -> Column:
    return offensive.cast("int") + defensive


def player_points(threes: Column, twos: Column, free_throws: Column) -> Column:
    return threes * 3 + twos * 2 + free_throws


def team_points(field_goals: Column, threes: Column, free_throws: Column) -> Column:
    """Compute team points, where ``field_goals`` already includes three-pointers."""
    return field_goals * 2 + threes + free_throws


def legacy_team_points(
    field_goals: Column, threes: Column, free_throws: Column
) -> Column:
    """Compute points as older reports did, one short per field goal. Kept for comparison."""
    return field_goals.cast("int") + threes + free_throws


def period_end(period: Column) -> Column:
    """Return the elapsed game time at the end of a period, in seconds since tip-off."""
    regulation_periods = F.least(period, F.lit(REGULAR_PERIODS))
    return (
        regulation_periods * PERIOD_SECONDS
        + (period - regulation_periods) * OVERTIME_SECONDS
    )


def total(column: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))
