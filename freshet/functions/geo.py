"""Geospatial expressions for a spherical Earth.

Spatial searches use Earth-centred Cartesian coordinates in kilometres. A 3D grid in that space has
no discontinuity at the antimeridian and no singularity at the poles, and ordering by chord distance
is equivalent to ordering by great-circle distance.
"""

import math

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

VALID_POSITION = "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)"

CARTESIAN = [
    f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude)) AS x",
    f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude)) AS y",
    f"{EARTH_RADIUS_KM}D * sin(radians(latitude)) AS z",
]

# Aggregates for the bounding box of a group of points.
BOUNDING_BOX_AGGREGATES = [
    f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in AXES
]


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def distance_km(a: str, b: str) -> str:
    """Return the haversine distance between latitude/longitude structs; null if either is null."""
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + "
        f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
        f"pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    # For antipodal points, rounding error can push the asin argument slightly above 1.
    return f"({2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def cell(cell_size: float, point: tuple[str, ...] = AXES) -> str:
    """Return the indexes of the grid cell containing a point, with ``cell_size`` in kilometres."""
    indexes = (
        f"floor(({coord}) / {cell_size}D) AS {axis}" for axis, coord in zip(AXES, point)
    )
    return f"struct({', '.join(indexes)})"


def cell_key(cell_size: float, point: tuple[str, ...] = AXES) -> str:
    """Hash a point's grid cell into a join key. Hash collisions only add search candidates."""
    return (
        f"xxhash64({', '.join(f'floor(({coord}) / {cell_size}D)' for coord in point)})"
    )


def neighbour_cell_key(
    cell_size: float, margin: float, corner: str, point: tuple[str, ...] = AXES
) -> str:
    """Return the join key of one cell in a 2x2x2 block, selected by ``corner`` (0 to 7).

    The block covers ``point - margin`` to ``point - margin + cell_size`` on every axis.
    """
    indexes = (
        f"floor(({coord} - {margin}D) / {cell_size}D) + getbit({corner}, {bit})"
        for bit, coord in enumerate(point)
    )
    return f"xxhash64({', '.join(indexes)})"


def _euclidean_norm(component: str) -> str:
    return (
        "sqrt(" + " + ".join(f"pow({component.format(axis)}, 2)" for axis in AXES) + ")"
    )


# Minimum and maximum Euclidean distance from a row's point to its bounding box.
MIN_DISTANCE_TO_BOX = _euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0D)")
MAX_DISTANCE_TO_BOX = _euclidean_norm("greatest({0} - min_{0}, max_{0} - {0})")


def chord_distance_to(other: str) -> str:
    """Return the Euclidean distance from a row's point to an (x, y, z) struct."""
    return _euclidean_norm(f"{{0}} - {other}.{{0}}")


def min_box_distance(a: str, b: str) -> str:
    """Return the minimum Euclidean distance between two bounding box structs."""
    return _euclidean_norm(
        f"greatest({a}.min_{{0}} - {b}.max_{{0}}, {b}.min_{{0}} - {a}.max_{{0}}, 0D)"
    )
