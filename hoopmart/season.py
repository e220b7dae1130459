"""Season date boundaries. Jobs take them as arguments and never read the system clock."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column


@dataclass(frozen=True)
class Season:
    """The inclusive range of game dates that a load accepts."""

    start: date
    as_of: date

    def __post_init__(self) -> None:
        if self.as_of < self.start:
            raise ValueError(
                f"the as-of date {self.as_of} lies before the start {self.start}"
            )

    def covers(self, game_date: Column) -> Column:
        return game_date.between(self.start, self.as_of)


SEASON = Season(start=date(2024, 10, 22), as_of=date(2025, 5, 31))

# Season replays first load the data that landed before this date, then the rest.
MID_SEASON = date(2025, 2, 1)

# Models train on games before this date and score games on or after it.
FIRST_SCORED_DAY = date(2025, 3, 1)
