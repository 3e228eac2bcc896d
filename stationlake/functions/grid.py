"""A 3D grid index over the unit sphere, with no discontinuity at the poles or the antimeridian.

A spherical *cap* is a struct of a centre on the sphere (`x`, `y`, `z`) and a `radius_km`. Columns
are passed by name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.geo import EARTH_RADIUS_KM

# Distances are compared to two decimals, so bounds on the exact distance need this tolerance.
DISTANCE_TOLERANCE_KM = 0.011

_AXES = ("x", "y", "z")
_INDEX_BITS = 21
_FINEST_WIDTH = 2 / (2**_INDEX_BITS - 1)


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Return SQL expressions for the x, y and z components of a coordinate's unit vector."""
    lat, lon = f"radians({lat})", f"radians({lon})"
    return f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"


def cell_id(lat: str, lon: str, width: float = _FINEST_WIDTH) -> Column:
    """Return a coordinate's grid cell ID, with the three axis indexes packed into one integer."""
    indexes = (
        f"shiftleft(floor(({component} + 1) / {width}D), {_INDEX_BITS * axis})"
        for axis, component in enumerate(unit_vector(lat, lon))
    )
    return F.expr(" + ".join(indexes))


def parent_cell_id(cell: str, level: int) -> Column:
    """Return the parent ID of a finest-resolution cell in a grid with 2^`level` cells per axis."""
    prefix_mask = (2**level - 1) << (_INDEX_BITS - level)
    return F.col(cell).bitwiseAND(
        sum(prefix_mask << (_INDEX_BITS * axis) for axis in range(3))
    )


def clique_cell_id(diameter_km: float) -> Column:
    """Return the cell ID in a grid where any two points in a cell are within `diameter_km`."""
    diagonal = 2 * math.sin((diameter_km - DISTANCE_TOLERANCE_KM) / EARTH_RADIUS_KM / 2)
    width = diagonal / math.sqrt(3)
    if width < _FINEST_WIDTH:
        raise ValueError(f"{diameter_km} km is below the resolution of the grid")
    return cell_id("lat", "lon", width)


def point_cap(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert a coordinate to a cap with zero radius."""
    x, y, z = unit_vector(lat, lon)
    return F.expr(f"struct({x} AS x, {y} AS y, {z} AS z, 0D AS radius_km)")


def bounding_cap(points: str) -> Column:
    """Aggregate points into a bounding cap. The group must span less than one Earth radius."""
    bound_sums = [f"(max({points}.{axis}) + min({points}.{axis}))" for axis in _AXES]
    extents = [f"(max({points}.{axis}) - min({points}.{axis}))" for axis in _AXES]
    norm, diagonal = (
        "hypot({}, hypot({}, {}))".format(*terms) for terms in (bound_sums, extents)
    )
    centre = ", ".join(
        f"{term} / {norm} AS {axis}" for term, axis in zip(bound_sums, _AXES)
    )
    return F.expr(
        f"struct({centre}, asin({diagonal} / 2) * {EARTH_RADIUS_KM}D AS radius_km)"
    )


def distance_bounds(cap: str, other: str) -> tuple[Column, Column]:
    """Return lower and upper bounds on the distance in kilometres between points in two caps."""
    cosine = " + ".join(f"{cap}.{axis} * {other}.{axis}" for axis in _AXES)
    centre_distance = f"acos(greatest(-1D, least(1D, {cosine}))) * {EARTH_RADIUS_KM}D"
    radius_sum = f"({cap}.radius_km + {other}.radius_km)"
    return F.expr(f"{centre_distance} - {radius_sum}"), F.expr(
        f"{centre_distance} + {radius_sum}"
    )


def caps_within_radius(cap: str, other: str, radius_km: float) -> tuple[Column, Column]:
    """Check if any point pair across two caps may be within `radius_km`, and if all must be."""
    min_km, max_km = distance_bounds(cap, other)
    return (
        min_km <= radius_km + DISTANCE_TOLERANCE_KM,
        max_km <= radius_km - DISTANCE_TOLERANCE_KM,
    )
