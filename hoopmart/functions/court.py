"""Court geometry for ``loc_x`` and ``loc_y``, measured in tenths of a foot from the basket."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive integer coordinate bounds of the half court.
HALF_COURT_X = (-250, 250)
HALF_COURT_Y = (-47, 422)

BASKET_RADIUS = 40
SHORT_RADIUS = 140
ARC_RADIUS = 237.5
CORNER_X = 220
CORNER_Y = 92

SHOT_CLASSES = ("basket", "short", "corner", "mid", "long")


def has_location() -> Column:
    return F.col("loc_x").isNotNull() & F.col("loc_y").isNotNull()


def on_half_court() -> Column:
    return F.col("loc_x").between(*HALF_COURT_X) & F.col("loc_y").between(*HALF_COURT_Y)


def grid_cell(width: int) -> list[Column]:
    """Return square grid indices ``cell_x`` and ``cell_y``, floored so that -1 is in cell -1."""
    if width <= 0:
        raise ValueError(f"the cell width must be positive, not {width}")
    return [
        F.expr(f"int(floor(loc_{axis} / {width:d})) AS cell_{axis}") for axis in "xy"
    ]


def basket_distance() -> Column:
    x = F.col("loc_x").cast("double")
    y = F.col("loc_y").cast("double")
    return F.sqrt(x * x + y * y)


def in_corner() -> Column:
    return (F.abs(F.col("loc_x").cast("bigint")) >= CORNER_X) & (
        F.col("loc_y") <= CORNER_Y
    )


def shot_class() -> Column:
    """Classify a shot with non-null coordinates as one of :data:`SHOT_CLASSES`."""
    distance = basket_distance()
    return (
        F.when(distance < BASKET_RADIUS, "basket")
        .when(distance < SHORT_RADIUS, "short")
        .when(in_corner(), "corner")
        .when(distance < ARC_RADIUS, "mid")
        .otherwise("long")
    )
