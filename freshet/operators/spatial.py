"""Exact neighbour searches on the sphere, implemented as equi-joins on cubic grid cells.

A naive grid join compares all points in neighbouring cells, which is quadratic in dense regions.
Both searches instead subdivide dense cells and prune them by bounding box, until the remaining
candidates are few enough to compare directly.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from freshet.functions import exprs, geo
from freshet.operators.components import connected_components
from freshet.operators.joins import lookup_join, salted_lookup_join
from freshet.session import materialize

# Maximum targets per cell, or position pairs per cell pair, before subdividing. Subdivision costs
# several stages, so small clusters should not trigger it. Once triggered, it uses a lower limit.
DIRECT_COMPARISONS = 1024
_SMALLER_ONCE_CUT = 8

# A power of two, so that child cells nest exactly in floating point.
_CUTS_PER_EDGE = 4
_SMALLEST_EDGE_KM = 1e-6

# Rounding tolerance for the bounding-box tests, which must never prune a true neighbour.
_SLACK_KM = 1e-8

_POSITION = "struct(latitude, longitude)"


def find_nearest(
    points: DataFrame, point_id: str, targets: DataFrame, target_id: str, max_km: float
) -> DataFrame:
    """Add the id of each point's nearest target within ``max_km``, and its ``distance_km``.

    Both are null if the point is invalid or has no target in range. Distances are compared at
    micrometre precision, with ties broken by the lowest target id.
    """
    radius = geo.chord_km(max_km) + _SLACK_KM
    edge_km = 2 * radius + _SLACK_KM
    valid_targets = targets.filter(geo.VALID_POSITION).selectExpr(
        f"{target_id} AS id", f"{_POSITION} AS position", *geo.CARTESIAN
    )
    # Invalid positions get a sentinel key that matches no cell. Unlike null, it can be salted.
    cell = f"if({geo.VALID_POSITION}, {geo.neighbour_cell_key(edge_km, radius, 'corner')}, 0L)"
    probes = points.selectExpr(
        "*",
        *geo.CARTESIAN,
        f"explode(sequence(0, if({geo.VALID_POSITION}, 7, 0))) AS corner",
    ).selectExpr("* EXCEPT (corner)", f"{cell} AS cell", f"{radius}D AS within")

    ranked = f"transform(spots, t -> (rint({geo.chord_distance_to('t')} * 1e9), t.id, t.position))"
    return (
        reduce(
            DataFrame.unionByName,
            _generate_candidates(probes, point_id, valid_targets, edge_km),
        )
        .selectExpr(*points.columns, f"array_min({ranked}) AS best")
        .groupBy(*points.columns)
        .agg(*exprs("min(best) AS best"))
        .selectExpr(
            "*", f"{geo.distance_km(_POSITION, 'best.position')} AS distance_km"
        )
        .selectExpr(
            *points.columns,
            f"if(distance_km <= {max_km}D, best.id, NULL) AS {target_id}",
            f"if(distance_km <= {max_km}D, distance_km, NULL) AS distance_km",
        )
    )


def _generate_candidates(
    probes: DataFrame, point_id: str, targets: DataFrame, edge_km: float
) -> Iterator[DataFrame]:
    """Yield probes joined to their cell's targets at each grid level, subdividing dense cells."""
    max_per_cell = DIRECT_COMPARISONS
    while True:
        targets = targets.withColumn("cell", *exprs(geo.cell_key(edge_km)))
        counts = targets.groupBy("cell").count()
        max_count, n_targets = counts.selectExpr(
            "nvl(max(count), 0)", "nvl(sum(count), 0)"
        ).first()
        dense_cells = counts.filter(f"count > {max_per_cell}")
        is_last_level = max_count <= max_per_cell or edge_km < _SMALLEST_EDGE_KM
        sparse = (
            targets if is_last_level else targets.join(dense_cells, "cell", "left_anti")
        )
        cells = sparse.groupBy("cell").agg(
            *exprs("collect_list((id, position, x, y, z)) AS spots")
        )
        yield lookup_join(probes, cells, "cell", n_targets, point_id)
        if is_last_level:
            return

        edge_km = edge_km / _CUTS_PER_EDGE
        max_per_cell = DIRECT_COMPARISONS // _SMALLER_ONCE_CUT
        targets = materialize(
            targets.groupBy("cell", "position", *geo.AXES)
            .agg(*exprs("min(id) AS id"))
            .join(dense_cells.select("cell"), "cell")
        )
        subcells = targets.groupBy("cell", *exprs(f"{geo.cell_key(edge_km)} AS part"))
        candidates = lookup_join(
            probes,
            subcells.agg(*exprs(*geo.BOUNDING_BOX_AGGREGATES)),
            "cell",
            n_targets,
            point_id,
        )
        probes = materialize(_prune_cubes(candidates, point_id).select(*probes.columns))


def _prune_cubes(candidates: DataFrame, point_id: str) -> DataFrame:
    """Keep only the candidate cells that may contain each point's nearest target.

    Every bounding box contains a target no further away than its farthest corner. This upper bound
    tightens the search radius ``within``, and boxes entirely outside that radius are pruned.
    """
    upper_bound = (
        f"min({geo.MAX_DISTANCE_TO_BOX}) OVER (PARTITION BY {point_id}) + {_SLACK_KM}D"
    )
    in_range = f"part IS NOT NULL AND {geo.MIN_DISTANCE_TO_BOX} <= within"
    return (
        candidates.filter(in_range)
        .selectExpr(
            "* EXCEPT (cell, within)",
            "part AS cell",
            f"least(within, {upper_bound}) AS within",
        )
        .filter(in_range)
    )


def find_connected_components(
    points: DataFrame, point_id: str, link_km: float
) -> DataFrame:
    """Assign each valid point a ``component``, transitively linking points within ``link_km``.

    The cell diagonal equals the link distance, so points in the same cell are connected without
    being compared. The graph has one node per cell, identified by its lowest point id.
    """
    edge_km = (geo.chord_km(link_km) - _SLACK_KM) / math.sqrt(3)
    indexed_points = materialize(
        points.filter(geo.VALID_POSITION)
        .selectExpr(point_id, f"{_POSITION} AS position", *geo.CARTESIAN)
        .selectExpr("*", f"{geo.cell(edge_km)} AS home")
    )
    nodes = indexed_points.groupBy("home").agg(*exprs(f"min({point_id}) AS node"))
    links = _find_linked_cubes(
        indexed_points.drop(point_id).distinct(), edge_km, link_km
    )
    edges = (
        links.join(nodes.toDF("home_a", "a"), "home_a")
        .join(nodes.toDF("home_b", "b"), "home_b")
        .select("a", "b")
    )
    components = nodes.join(connected_components(edges), "node", "left")
    return salted_lookup_join(indexed_points, components, "home", point_id).selectExpr(
        point_id, "coalesce(component, node) AS component"
    )


def _compute_bounding_boxes(positions: DataFrame, edge_km: float) -> DataFrame:
    """Return one ``box`` per cell with its bounds, position count and a representative position."""
    return (
        positions.groupBy(
            "home",
            *exprs(
                f"{geo.cell(edge_km * _CUTS_PER_EDGE)} AS parent",
                f"{geo.cell(edge_km)} AS cell",
            ),
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "min(position) AS position",
                *geo.BOUNDING_BOX_AGGREGATES,
            )
        )
        .selectExpr("parent", "struct(*) AS box")
    )


def _find_linked_cubes(
    positions: DataFrame, edge_km: float, link_km: float
) -> DataFrame:
    """Find the cell pairs (``home_a``, ``home_b``) linked by two points within ``link_km``."""
    radius = geo.chord_km(link_km) + _SLACK_KM
    pair_key = ["home_a", "home_b"]

    def is_linked_expr(a: str, b: str) -> str:
        return f"{geo.distance_km(a, b)} <= {link_km}D"

    # A cell padded by the link distance on both sides fits in a block five cells wide.
    block_km = 5 * edge_km
    boxes = _compute_bounding_boxes(positions, edge_km)
    min_corner = tuple(f"box.min_{axis}" for axis in geo.AXES)
    pairs = (
        boxes.selectExpr("box", "explode(sequence(0, 7)) AS corner")
        .selectExpr(
            "box AS a",
            f"{geo.neighbour_cell_key(block_km, radius, 'corner', min_corner)} AS block",
        )
        .join(
            boxes.selectExpr(
                "box AS b", f"{geo.cell_key(block_km, min_corner)} AS block"
            ),
            "block",
        )
        .filter("a.home < b.home")
    )

    links = []
    while True:
        pairs = materialize(
            pairs.filter(f"{geo.min_box_distance('a', 'b')} <= {radius}D").selectExpr(
                "a.home AS home_a",
                "b.home AS home_b",
                "a.cell AS cell_a",
                "b.cell AS cell_b",
                f"{is_linked_expr('a.position', 'b.position')} AS linked",
                f"a.n * double(b.n) <= {DIRECT_COMPARISONS} OR {edge_km < _SMALLEST_EDGE_KM} AS small",
            )
        )
        linked_pairs = pairs.filter("linked").select(*pair_key)
        unresolved_pairs = pairs.filter("NOT linked").join(
            linked_pairs, pair_key, "left_anti"
        )
        cell_positions = positions.selectExpr(geo.cell(edge_km), "position")
        pairwise_matches = (
            unresolved_pairs.filter("small")
            .join(cell_positions.toDF("cell_a", "at_a"), "cell_a")
            .join(cell_positions.toDF("cell_b", "at_b"), "cell_b")
            .filter(is_linked_expr("at_a", "at_b"))
        )
        links += [linked_pairs, pairwise_matches.select(*pair_key)]

        dense_pairs = unresolved_pairs.filter("NOT small")
        if dense_pairs.isEmpty():
            return reduce(DataFrame.unionByName, links)
        edge_km /= _CUTS_PER_EDGE
        boxes = _compute_bounding_boxes(positions, edge_km)
        pairs = dense_pairs.join(boxes.toDF("cell_a", "a"), "cell_a").join(
            boxes.toDF("cell_b", "b"), "cell_b"
        )
