"""Build proximity graph edges between geographic points without enumerating all pairs within the radius.

Points are bucketed into a 3D grid whose cells are small enough that any two points in a cell are within the radius,
so each point only needs an edge to its cell's representative (the point with the lowest id). Two neighbouring cells
are connected if any pair of points across them is within the radius. Representatives and bounding boxes resolve most
cell pairs; the rest are subdivided until resolved. Cost scales with the number of cells regardless of point density,
and the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.operators.execution import skew_safe_join, union_all
from stopboard.storage.scratch import materialize, scratch_space

EARTH_RADIUS_M = 6_371_000

_AXES = "xyz"
_SUBDIVISION_FACTOR = 4
# Limit of coordinate precision; subdividing further cannot resolve more pairs.
_MIN_CELL_SIZE_M = 1e-9
# Search radius in cell side lengths, slightly larger than a cell's diagonal.
_RADIUS_IN_CELLS = 1.75


def _point_sql(template: str) -> str:
    """Return SQL for an (x, y, z) struct, substituting each axis for `{axis}` in `template`."""
    return (
        "named_struct("
        + ", ".join(f"'{axis}', {template.format(axis=axis)}" for axis in _AXES)
        + ")"
    )


def _within_radius_sql(delta_template: str) -> str:
    return (
        " + ".join(f"pow({delta_template.format(axis=axis)}, 2)" for axis in _AXES)
        + f" <= {_RADIUS_IN_CELLS**2}D"
    )


def _grid_cell_sql(scale: int) -> str:
    return _point_sql(f"floor({{axis}} * {scale}D)")


def _build_grid_cells(points: DataFrame, scale: int) -> DataFrame:
    """Group points into cells of side `1 / scale`, returning each cell's minimum `id` and the `extent` of its points."""
    extent_sql = f"""named_struct(
        'first', min_by({_point_sql("{axis}")}, id), 'low', {_point_sql("min({axis})")}, 'high', {_point_sql("max({axis})")})"""
    return points.groupBy(F.expr(f"{_grid_cell_sql(scale)} AS cube")).agg(
        F.min("id").alias("id"), F.expr(f"{extent_sql} AS extent")
    )


def build_proximity_edges(locations: DataFrame, radius_m: float) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as the graph of all pairs within `radius_m`.

    `locations` has columns `id`, `lat` and `lon`. Uses great-circle distance and ignores invalid coordinates.
    """
    cell_size_m = (
        2
        * EARTH_RADIUS_M
        * math.sin(radius_m / (2 * EARTH_RADIUS_M))
        / _RADIUS_IN_CELLS
    )
    earth_radius_sql = f"{EARTH_RADIUS_M / cell_size_m}D"
    with scratch_space(locations.sparkSession) as persist:
        points = locations.where(
            "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
        ).selectExpr(
            "id",
            f"{earth_radius_sql} * cos(radians(lat)) * cos(radians(lon)) AS x",
            f"{earth_radius_sql} * cos(radians(lat)) * sin(radians(lon)) AS y",
            f"{earth_radius_sql} * sin(radians(lat)) AS z",
        )
        cells = persist(_build_grid_cells(points, 1))
        edge_dfs = [
            points.selectExpr("id AS src", f"{_grid_cell_sql(1)} AS cube").join(
                cells.selectExpr("cube", "id AS dst"), "cube"
            )
        ]

        offsets_sql = ", ".join(
            f"({x} AS x, {y} AS y, {z} AS z)"
            for x, y, z in product(range(-2, 3), repeat=3)
            if (x, y, z) > (0, 0, 0)
        )
        cell_pairs = (
            cells.selectExpr(
                "id AS src",
                "cube AS cube_a",
                "extent AS a",
                f"explode(array({offsets_sql})) AS step",
            )
            .withColumn("cube_b", F.expr(_point_sql("cube_a.{axis} + step.{axis}")))
            .join(
                cells.selectExpr("id AS dst", "cube AS cube_b", "extent AS b"), "cube_b"
            )
        )
        scale = 1
        while True:
            candidate_pairs = cell_pairs.where(
                _within_radius_sql(
                    "greatest(0, a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis})"
                )
            )
            is_near_sql = _within_radius_sql("a.first.{axis} - b.first.{axis}")
            checked_pairs = persist(
                candidate_pairs.selectExpr(
                    "src", "dst", "cube_a", "cube_b", f"{is_near_sql} AS near"
                )
            )
            edge_dfs.append(checked_pairs.where("near"))
            unresolved_pairs = checked_pairs.join(
                checked_pairs.where("near"), ["src", "dst"], "left_anti"
            )
            if cell_size_m / scale < _MIN_CELL_SIZE_M or unresolved_pairs.isEmpty():
                return materialize(
                    union_all(df.select("src", "dst") for df in edge_dfs).where(
                        "src <> dst"
                    )
                )
            scale *= _SUBDIVISION_FACTOR
            cell_pairs = _subdivide_cell_pairs(
                unresolved_pairs, _build_grid_cells(points, scale)
            )


def _subdivide_cell_pairs(pairs: DataFrame, child_cells: DataFrame) -> DataFrame:
    """Replace both cells of each pair with the `child_cells` they contain."""
    parent_cell_sql = _point_sql(
        f"shiftright(cube.{{axis}}, {_SUBDIVISION_FACTOR.bit_length() - 1})"
    )
    for side in "ab":
        children = child_cells.selectExpr(
            f"{parent_cell_sql} AS around", f"cube AS cube_{side}", f"extent AS {side}"
        )
        pairs = skew_safe_join(
            pairs.withColumnRenamed(f"cube_{side}", "around"), children, ["around"]
        ).drop("around")
    return pairs
