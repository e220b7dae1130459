"""Exact k-nearest-neighbour search in the unit cube, using a grid index to avoid a cross join.

Grid level n splits each axis into 2**n bins. For each point, the smallest enclosing cell with
enough other points gives an upper bound on the search radius. All cells intersecting that radius
are then searched. Points in dense regions use a fine grid and only the few isolated points use a
coarse one, so the number of comparisons grows linearly with the number of points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import filter_by_parent_keys
from hoopmart.operators.ranking import top_per_key
from hoopmart.workspace import materialize

_CELL_KEY = ["cell", "level"]
_BINS_PER_AXIS_EXPR = "shiftleft(1, level)"
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    count: int,
    grid_axes: Sequence[str] | None = None,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each point.

    Returns ``key``, ``rank``, ``neighbour`` and ``distance``. Coordinates must lie between 0 and 1,
    and distances are Euclidean over all of them. ``grid_axes`` may be a subset of the coordinates,
    which saves work when one coordinate is determined by the others.
    """
    axes = grid_axes or coordinates
    points = materialize(points.select(key, *coordinates), "points")
    # Only ``count`` + 1 candidates are needed from each group of identical points.
    candidates = top_per_key(points, coordinates, [key], count + 1)
    index = _explode_grid_levels(candidates, axes).selectExpr(
        *_CELL_KEY,
        f"{key} AS neighbour",
        *(f"{name} AS other_{name}" for name in coordinates),
    )

    def compute_distances(probes: DataFrame) -> DataFrame:
        squared_distance = " + ".join(
            f"({c} - other_{c}) * ({c} - other_{c})" for c in coordinates
        )
        # Coarse cells skew the index and dense cells the probes, so both sides must be splittable.
        pairs = probes.join(index, _CELL_KEY).filter(f"{key} <> neighbour")
        return pairs.withColumn("distance", F.expr(f"sqrt({squared_distance})"))

    def select_nearest(pairs: DataFrame) -> DataFrame:
        return top_per_key(pairs, [key], ["distance", "neighbour"], count)

    eligible_cells = (
        index.groupBy(*_CELL_KEY).count().filter(f"count > {count} OR level = 0")
    )
    enclosing_cells = (
        filter_by_parent_keys(
            _explode_grid_levels(points, axes), eligible_cells, _CELL_KEY
        )
        .groupBy(key, *coordinates)
        .agg(F.max("level").alias("level"))
        .selectExpr("*", _cell_id_expr([_bin_index_expr(axis) for axis in axes]))
    )
    radii = (
        select_nearest(compute_distances(enclosing_cells))
        .groupBy(key, *coordinates)
        .agg((F.max("distance") + _ROUNDING_TOLERANCE).alias("radius"))
    )
    pairs_in_radius = compute_distances(_get_cells_within_radius(radii, axes)).filter(
        "distance <= radius"
    )
    return select_nearest(pairs_in_radius).select(key, "rank", "neighbour", "distance")


def _max_grid_level(axes: Sequence[str]) -> int:
    """Return the finest level, capped so cell IDs fit a bigint. The cap affects only performance."""
    return min(16, 63 // len(axes))


def _bin_index_expr(value: str) -> str:
    """Build the SQL expression for a value's bin index at the row's grid level."""
    return f"greatest(0, least(floor(({value}) * {_BINS_PER_AXIS_EXPR}), {_BINS_PER_AXIS_EXPR} - 1))"


def _cell_id_expr(bin_exprs: Sequence[str]) -> str:
    shifted_bins = (
        f"shiftleft({bin_expr}, {i} * level)" for i, bin_expr in enumerate(bin_exprs)
    )
    return f"{' + '.join(shifted_bins)} AS cell"


def _explode_grid_levels(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    levels = points.selectExpr(
        "*", f"explode(sequence(0, {_max_grid_level(axes)})) AS level"
    )
    return levels.selectExpr(
        "*", _cell_id_expr([_bin_index_expr(axis) for axis in axes])
    )


def _get_cells_within_radius(radii: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return the cells intersecting each point's radius, at a level giving at most 3 per axis."""
    level = f"greatest(0, least(int(floor(-log2(radius))), {_max_grid_level(axes)}))"
    probes = radii.selectExpr("*", f"{level} AS level")
    axis_distances = []
    for axis in axes:
        bin_range = f"sequence({_bin_index_expr(f'{axis} - radius')}, {_bin_index_expr(f'{axis} + radius')})"
        probes = probes.selectExpr("*", f"explode({bin_range}) AS slot_{axis}")
        offset = F.expr(f"{axis} - slot_{axis} / {_BINS_PER_AXIS_EXPR}")
        axis_distances.append(
            F.greatest(-offset, offset - F.expr(f"1 / {_BINS_PER_AXIS_EXPR}"), F.lit(0))
        )
    intersecting_cells = probes.filter(
        F.sqrt(sum(d * d for d in axis_distances)) <= F.col("radius")
    )
    return intersecting_cells.selectExpr(
        "*", _cell_id_expr([f"slot_{axis}" for axis in axes])
    )
