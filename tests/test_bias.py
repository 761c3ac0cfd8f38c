"""Test fitting, applying and refreshing bias correction curves."""

import datetime as dt

import pytest

from freshet.operators import bias
from freshet.plans import curves
from tests.compare import assert_same_rows
from tests.tables import (
    NAN,
    at,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    make_history_rows,
    stat,
    make_ensemble_row,
)

OCTOBER_START = dt.date(2023, 10, 1)


def fit_small_network(spark, simulated, observed, **forecasts):
    inputs = make_inputs(
        spark,
        registry=[("A", 1), ("B", 1)],
        simulated=make_history_rows(1, OCTOBER_START, simulated),
        observed=make_history_rows(
            "A_FLOW_cmd.csv", OCTOBER_START, [86400 * flow for flow in observed]
        ),
        **forecasts,
    )
    history = inputs.observations, inputs.simulation, inputs.stations
    return inputs, bias.fit_curves(*history, segments=4, min_sample=5)


def test_merges_knots_with_same_simulated_value(spark):
    _, curves_df = fit_small_network(spark, [0, 0, 2, 4, 8], [0, 2, 3, 9, 16])
    knots = collect_sorted_rows(
        bias.explode_knots(curves_df), "knot", "sim_cms", "obs_cms"
    )
    assert knots == [(0, 0, 1), (2, 2, 3), (3, 4, 9), (4, 8, 16)]


def test_skips_fit_below_min_sample_size(spark):
    _, curves_df = fit_small_network(spark, [0, 0, 2, 4, NAN], [0, 2, 3, 9, 16])
    assert curves_df.isEmpty()


def test_corrects_flows_with_matching_curve_and_passes_through_others(spark):
    flows = [-1, 0, 1, 3, 8, 10, None, NAN]
    hours_to_november = 5 * 24
    ensemble_rows = [
        make_ensemble_row(0, flows),
        make_ensemble_row(1, None),
        make_ensemble_row(2, []),
        make_ensemble_row(hours_to_november, flows),
    ]
    inputs, curves_df = fit_small_network(
        spark, [0, 0, 2, 4, 8], [0, 2, 3, 9, 16], ensembles=ensemble_rows
    )
    corrected_df = bias.correct_ensembles(
        inputs["ensembles"], inputs.stations, curves_df
    )
    uncorrected_flows = [*flows[:-1], None]
    assert collect_sorted_rows(
        corrected_df, "station_id", "ts", "flows", "bias_corrected"
    ) == [
        ("A", at(0), [1, 1, 2, 6, 16, 20, None, None], True),
        ("A", at(1), None, True),
        ("A", at(2), [], True),
        ("A", at(hours_to_november), uncorrected_flows, False),
        ("B", at(0), uncorrected_flows, False),
        ("B", at(1), None, False),
        ("B", at(2), [], False),
        ("B", at(hours_to_november), uncorrected_flows, False),
    ]


def test_month_with_zero_simulated_flow_maps_all_flows_to_observed_mean(spark):
    stats = [stat(0, (5, 0, -1, None, NAN, 1e30))]
    inputs, curves_df = fit_small_network(spark, [0] * 5, [1, 2, 3, 4, 5], stats=stats)
    corrected_df = bias.correct_stats(inputs["stats"], inputs.stations, curves_df)
    assert collect_sorted_rows(corrected_df)[0][3:] == (3, 3, 3, None, None, 3, True)


def test_merged_knots_stay_monotonic_despite_rounding(spark):
    _, curves_df = fit_small_network(spark, [0, 0, 0, 1, 2], [0.1] * 5)
    assert len(set(curves_df.first()["obs"])) == 1


@pytest.fixture
def monthly_loads(spark):
    """Return inputs before and after a load that updates, retracts and replaces history."""
    flows = list(range(61))
    observed = [
        row
        for station_id in "ABCD"
        for row in make_history_rows(
            f"{station_id}_b_FLOW_cmd.csv", OCTOBER_START, flows
        )
    ]
    initial_inputs = make_inputs(
        spark,
        registry=[(station_id, 1) for station_id in "ABCD"],
        simulated=make_history_rows(1, OCTOBER_START, flows),
        observed=observed,
    )
    november_start = dt.date(2023, 11, 1)
    next_load_hours = 24 * 10
    incremental_rows = [
        *make_history_rows("A_b_FLOW_cmd.csv", november_start, [500], next_load_hours),
        *make_history_rows("B_b_FLOW_cmd.csv", november_start, [None], next_load_hours),
        *make_history_rows(
            "C_a_FLOW_cmd.csv", november_start, flows[:30], next_load_hours
        ),
    ]
    return initial_inputs, initial_inputs.replacing(
        observed=make_dataframe(spark, "observed", observed + incremental_rows)
    )


def test_incremental_refresh_matches_full_fit_and_is_idempotent(
    monthly_loads, tmp_path
):
    initial_inputs, updated_inputs = monthly_loads
    curves.store_curves(initial_inputs, str(tmp_path))
    for _ in range(2):
        refreshed_df = curves.refresh_curves(
            updated_inputs, str(tmp_path), curves.get_latest_load_month(updated_inputs)
        )
        assert_same_rows(
            bias.explode_knots(refreshed_df), bias.explode_knots(updated_inputs.curves)
        )
        assert collect_sorted_rows(
            refreshed_df, "station_id", "cal_month", "refitted"
        ) == [
            ("A", 10, False),
            ("A", 11, True),
            ("B", 10, False),
            ("C", 11, True),
            ("D", 10, False),
            ("D", 11, False),
        ]


def test_refresh_without_stored_curves_runs_full_fit(monthly_loads, tmp_path):
    _, updated_inputs = monthly_loads
    refreshed_df = curves.refresh_curves(
        updated_inputs, str(tmp_path), curves.get_latest_load_month(updated_inputs)
    )
    assert_same_rows(
        bias.explode_knots(refreshed_df), bias.explode_knots(updated_inputs.curves)
    )
