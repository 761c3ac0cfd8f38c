"""Test cleaning and daily aggregation with hand-computed cases and generated forecasts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.functions.dates import FORECAST_HOURS
from freshet.operators import boundary, daily
from freshet.plans.boundaries import Boundaries
from freshet.schemas import MEMBER_COLUMNS, STATISTICS
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    at,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    stat,
    make_ensemble_row,
)


def make_member_flows(first, second, high_res):
    return [first, second, *[1.0] * 49, high_res]


ENSEMBLE_ROWS = [
    make_ensemble_row(0, make_member_flows(1, -2, 9)),
    make_ensemble_row(1, make_member_flows(None, None, 9)),
    make_ensemble_row(3, make_member_flows(3, 6, None)),
    make_ensemble_row(6, make_member_flows(100, NAN, 9)),
    make_ensemble_row(24, make_member_flows(0.5, 0, None)),
    make_ensemble_row(48, make_member_flows(7, None, 9)),
]
STATS_ROWS = [
    stat(0, (4, 3, 2, 1, -1, None)),
    stat(1, (50, None, None, None, None, 9)),
    stat(3, (6, 5, 4.5, 2, 1, 9)),
    stat(24, (2, 1.5, 1, 0.5, 0.25, None)),
]


def test_members_are_cleaned_then_clipped_then_averaged(spark):
    daily_df = daily.member_days(make_dataframe(spark, "ensembles", ENSEMBLE_ROWS))
    assert collect_sorted_rows(daily_df, "flow_date", "members") == [
        (ISSUE_DATE, [172800, 259200, *[86400] * 49]),
        (ISSUE_DATE + DAY, [43200, 0, *[86400] * 49]),
    ]


def test_each_statistic_has_its_own_daily_aggregate(spark):
    daily_df = daily.compute_daily_stats(make_dataframe(spark, "stats", STATS_ROWS))
    assert collect_sorted_rows(
        daily_df, "lead_days", "n_steps", *STATISTICS, "flow_mean"
    ) == [
        (0, 2, 518400, 345600, 561600, 129600, 0, 280800),
        (1, 1, 172800, 129600, 86400, 43200, 21600, 86400),
    ]


def test_drops_timestep_when_latest_revision_is_incomplete(spark):
    rows = [
        make_ensemble_row(0, [1.0]),
        make_ensemble_row(0, [NAN], load=10),
        make_ensemble_row(3, [2.0]),
        make_ensemble_row(3, [2.0]),
    ]
    assert collect_sorted_rows(
        daily.get_complete_member_steps(make_dataframe(spark, "ensembles", rows)), "ts"
    ) == [(at(3),)]


def test_preserves_member_numbers_after_high_resolution_member(spark):
    flows_df = daily.compute_daily_member_flows(
        make_dataframe(spark, "ensembles", [make_ensemble_row(0, list(range(1, 55)))])
    )
    assert collect_sorted_rows(flows_df, "member", "flow_cmd") == [
        (n, 86400 * n) for n in [*range(1, 52), 53, 54]
    ]


@pytest.mark.parametrize(("average", "expected"), [("sum", 561600), ("mean", 280800)])
def test_flow_avg_uses_configured_aggregation(spark, average, expected):
    paired_df = boundary.pair_timesteps(
        make_dataframe(spark, "ensembles", ENSEMBLE_ROWS),
        make_dataframe(spark, "stats", STATS_ROWS),
    )
    first_day = collect_sorted_rows(
        boundary.aggregate_daily(paired_df, average), "flow_date", "flow_avg"
    )[0]
    assert first_day == (ISSUE_DATE, expected)


def test_rejects_mismatched_dates_even_when_day_counts_match(spark):
    shifted_stats = [*STATS_ROWS[:3], stat(48, 1.0)]
    inputs = make_inputs(
        spark, registry=[("A", 1)], ensembles=ENSEMBLE_ROWS, stats=shifted_stats
    )
    boundaries = Boundaries(inputs, [ISSUE_DATE])
    assert boundaries.table().isEmpty()
    assert collect_sorted_rows(boundaries.rejects()) == [
        ("A", ISSUE_DATE, 1, "day_mismatch")
    ]


def test_full_forecast_satisfies_boundary_file_invariants(spark):
    flows = np.random.default_rng(1).lognormal(size=(len(FORECAST_HOURS), 52))
    members = flows[:, :51]
    quartiles = np.percentile(members, [100, 75, 25, 0], axis=1)
    stats = np.vstack(
        [quartiles[:2], members.mean(axis=1), quartiles[2:], flows[:, 51]]
    ).T
    inputs = make_inputs(
        spark,
        registry=[("A", 1), ("B", 1)],
        ensembles=[
            make_ensemble_row(hour, row.tolist())
            for hour, row in zip(FORECAST_HOURS, flows)
        ],
        stats=[stat(hour, tuple(row)) for hour, row in zip(FORECAST_HOURS, stats)],
    )
    boundary_pdf = (
        Boundaries(inputs, [ISSUE_DATE])
        .table()
        .orderBy("flow_date")
        .toArrow()
        .to_pandas()
    )
    station_a, station_b = (
        rows.set_index("flow_date").iloc[:, 2:]
        for _, rows in boundary_pdf.groupby("station_id")
    )

    assert station_a.equals(station_b)
    assert list(station_a.index) == [ISSUE_DATE + lead * DAY for lead in range(16)]
    assert (station_a[MEMBER_COLUMNS].min(axis=1) >= station_a["flow_min"]).all()
    assert (station_a[MEMBER_COLUMNS].max(axis=1) <= station_a["flow_max"]).all()
    steps_per_day = station_a["flow_avg"] / station_a[MEMBER_COLUMNS].mean(axis=1)
    np.testing.assert_allclose(steps_per_day, [8] * 6 + [4] * 9 + [1])
    np.testing.assert_allclose(station_a[STATISTICS].iloc[-1], 86400 * stats[-1, :5])


_FLOW_STRATEGY = st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0, 1e-37, None, NAN])
_LOADS_STRATEGY = st.dictionaries(
    st.tuples(st.sampled_from([0, 3, 21, 24, 30]), st.sampled_from([9, 10, 40])),
    st.none() | st.lists(_FLOW_STRATEGY, max_size=3),
)


@settings(max_examples=20, deadline=None, database=None)
@given(loads=_LOADS_STRATEGY, partitions=st.integers(1, 4))
def test_daily_aggregation_is_exact_regardless_of_order_duplicates_and_partitioning(
    spark, loads, partitions
):
    latest_flows = {hours: flows for (hours, _), flows in sorted(loads.items())}
    flows_by_day_member = {}
    for hours, flows in latest_flows.items():
        if flows and all(flow is not None and flow == flow for flow in flows):
            for member, flow in enumerate(flows, start=1):
                flows_by_day_member.setdefault((hours // 24, member), []).append(
                    max(flow, 0)
                )
    expected = [
        (*key, 86400 * (np.cumsum(v)[-1] / len(v)))
        for key, v in sorted(flows_by_day_member.items())
    ]

    rows = [
        make_ensemble_row(hours, flows, load=load)
        for (hours, load), flows in loads.items()
    ]
    raw_df = make_dataframe(spark, "ensembles", rows + rows[::2]).repartition(
        partitions
    )
    assert (
        collect_sorted_rows(
            daily.compute_daily_member_flows(raw_df), "lead_days", "member", "flow_cmd"
        )
        == expected
    )
