"""Tests for station-to-reach matching, with neighbour searches checked against brute force."""

import numpy as np
import pytest

from freshet.operators import components, joins, spatial, stations
from freshet.plans.inputs import Inputs
from tests.tables import NAN, make_dataframe, make_inputs, collect_sorted_rows


def make_catalogue_rows(*rows):
    return [(src_order, *row, "FLOW", None) for src_order, row in enumerate(rows)]


def compute_pairwise_distances(points_a, points_b):
    lat_a, lon_a = np.radians(points_a).T[:, :, None]
    lat_b, lon_b = np.radians(points_b).T[:, None, :]
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lat_a - lat_b) / 2) ** 2 + lon_term))


def generate_clustered_points(rng, n_points, scales):
    """Generate points clustered at several scales around a lake, the antimeridian and the North Pole."""
    centres = rng.choice([(3.0, -43.0), (-20.0, 180.0), (89.99, 0.0)], n_points)
    points = centres + rng.normal(size=(n_points, 2)) * rng.choice(
        scales, (n_points, 1)
    )
    points[centres[:, 0] > 89, 1] *= 3000
    return np.column_stack(
        [np.minimum(points[:, 0], 90), (points[:, 1] + 180) % 360 - 180]
    )


def test_every_requested_station_is_resolved_or_rejected_once(spark):
    inputs = make_inputs(
        spark,
        requested=[
            ("S77_S",),
            ("NEW_A",),
            ("NEW_A",),
            ("NEW_B",),
            ("NEW_C",),
            ("NEW_D",),
        ],
        reaches=[(3, 27.01, -80), (2, 26, -81), (1, 27.01, -80)],
        catalogue=make_catalogue_rows(
            ("S77_S", "SW", 26, -81),
            ("NEW_A", "SW", 27, -80),
            ("NEW_A", "SW", 26, -81),
            ("NEW_B", "SW", 0, 0),
            ("NEW_C", "GW", 27, -80),
            ("NEW_D", "SW", NAN, -80),
            ("NEW_D", "SW", 27, -80),
            ("EXTRA", "SW", 26, -81),
        ),
    )
    assert collect_sorted_rows(inputs.placed) == [
        ("NEW_A", 1, "coordinates", None),
        ("NEW_B", None, None, "no_reach"),
        ("NEW_C", None, None, "no_location"),
        ("NEW_D", None, None, "no_reach"),
        ("S77_S", 13082767, "registry", None),
    ]


def test_falls_back_to_built_in_registry_without_station_tables(spark):
    reach_ids = collect_sorted_rows(Inputs(spark).stations, "reach_id")
    assert (len(reach_ids), len(set(reach_ids))) == (29, 21)


def test_equidistant_reaches_break_tie_by_lowest_id(spark):
    positions_df = stations.get_station_positions(
        make_dataframe(spark, "catalogue", make_catalogue_rows(("A", "SW", 27, -80)))
    )
    for west_id, east_id in [(1, 2), (2, 1)]:
        reaches_df = make_dataframe(
            spark, "reaches", [(west_id, 27, -80.01), (east_id, 27, -79.99)]
        )
        assert collect_sorted_rows(
            stations.snap_to_reaches(positions_df, reaches_df), "reach_id"
        ) == [(1,)]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
@pytest.mark.parametrize("direct_comparisons", [160, 10_000])
def test_nearest_reach_matches_brute_force(
    spark, monkeypatch, direct_comparisons, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(spatial, "DIRECT_COMPARISONS", direct_comparisons)
    rng = np.random.default_rng(2)
    station_points = generate_clustered_points(rng, 400, [0.002, 0.05, 0.3])
    reach_points = generate_clustered_points(rng, 900, [0.002, 0.02, 0.1])
    catalogue_rows = make_catalogue_rows(
        *((f"{i:03d}", "SW", *point) for i, point in enumerate(station_points))
    )
    snapped_df = stations.snap_to_reaches(
        stations.get_station_positions(
            make_dataframe(spark, "catalogue", catalogue_rows)
        ),
        make_dataframe(
            spark, "reaches", [(i, *point) for i, point in enumerate(reach_points)]
        ),
    )

    distances = compute_pairwise_distances(station_points, reach_points).round(9)
    expected = [row.argmin() if row.min() <= 10 else None for row in distances]
    assert None in expected
    assert [
        reach for _, reach in collect_sorted_rows(snapped_df, "station_id", "reach_id")
    ] == expected


@pytest.mark.parametrize("direct_comparisons", [2, 10**9])
def test_site_grouping_matches_brute_force(spark, monkeypatch, direct_comparisons):
    monkeypatch.setattr(spatial, "DIRECT_COMPARISONS", direct_comparisons)
    chain_points = [(10.0, 20 + i * 0.0045 + (i > 60) * 0.0002) for i in range(100)]
    rng = np.random.default_rng(3)
    base_points = np.vstack(
        [generate_clustered_points(rng, 250, [0.003, 0.012]), chain_points]
    )
    points = np.vstack(
        [
            base_points,
            base_points[:5],
            base_points[:250] - rng.random((250, 2)) * [0.0004, 0],
        ]
    )
    catalogue_rows = make_catalogue_rows(
        *((f"{i:03d}", "SW", *point) for i, point in enumerate(points))
    )

    adjacency, site_ids = compute_pairwise_distances(points, points) <= 0.5, np.arange(
        len(points)
    )
    for _ in points:
        site_ids = np.where(adjacency, site_ids, len(points)).min(axis=1)
    expected = [
        (f"{i:03d}", f"{site_id:03d}", (site_ids == site_id).sum())
        for i, site_id in enumerate(site_ids)
    ]
    assert (
        collect_sorted_rows(
            stations.group_stations_into_sites(
                make_dataframe(spark, "catalogue", catalogue_rows)
            )
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [0, 100, 1000])
def test_connected_components_merge_chains_across_batches(
    spark, settings, monkeypatch, edges_per_task
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges_df = spark.range(599).filter("id <> 199").selectExpr("id AS a", "id + 1 AS b")
    labels = [
        component
        for _, component in collect_sorted_rows(
            components.connected_components(edges_df)
        )
    ]
    assert labels == [0] * 200 + [200] * 400
