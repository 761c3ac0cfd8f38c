"""Test queries with no SQL equivalent: sketches vs. exact counts, optimizers vs. brute force."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.learning import huber, regimes, station_fits
from freshet.operators.history import get_valid_simulation
from freshet.queries import history, outlook, verification
from freshet.queries.daily import DAILY_MEMBER_FLOWS_SQL, complete_member_values_sql
from tests.compare import get_data_folder, run_sql
from tests.tables import (
    NAN,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    make_history_rows,
)


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_folder("sf0.001")


def assert_within_rank_error(estimates_df, values, group_keys, relative_error):
    groups = {
        key: rows["value"].to_numpy()
        for key, rows in values.to_pandas().groupby(group_keys)
    }
    actual_rows = collect_sorted_rows(estimates_df)
    assert {row[: len(group_keys)] for row in actual_rows} == set(groups)
    for *key, pct, n, estimate in actual_rows:
        group = groups[tuple(key)]
        rank = n * pct / 100
        rank_tolerance = relative_error * n + 1
        value_tolerance = 1e-9 * abs(estimate)
        assert n == len(group)
        assert (group < estimate - value_tolerance).sum() <= rank + rank_tolerance
        assert (group <= estimate + value_tolerance).sum() >= rank - rank_tolerance


def test_model_climate_is_within_rank_error_bound(spark, folder):
    values = run_sql(
        folder,
        f"""SELECT reach_id, flow_date - issue_date AS lead_days, greatest(cms, 0) AS value
            FROM ({complete_member_values_sql()})""",
    )
    estimates_df = outlook.approx_model_climate(spark, folder)
    assert_within_rank_error(estimates_df, values, ["reach_id", "lead_days"], 0.005)


def test_error_quantiles_are_within_rank_error_bound(spark, folder):
    errors_sql = f"SELECT lead_days, flow_cmd - obs_cmd AS value FROM ({verification.MEMBER_CASES_SQL})"
    estimates_df = verification.approx_error_quantiles(spark, folder)
    assert_within_rank_error(
        estimates_df, run_sql(folder, errors_sql), ["lead_days"], 0.001
    )


def test_coverage_estimates_are_close_to_exact_counts(spark, folder):
    exact_counts = run_sql(
        folder,
        """SELECT label, count(*), count(DISTINCT file_name), count(DISTINCT (file_name, flow_date))
           FROM (SELECT *, unnest([strftime(flow_date, '%Y-%m'), strftime(flow_date, '%Y'), 'all'])
                               AS label
                 FROM observed_flows WHERE NOT isnan(flow_cmd))
           GROUP BY label ORDER BY label""",
    )
    expected = [
        (
            label,
            n_rows,
            pytest.approx(n_files, 0.05, 2),
            pytest.approx(n_file_days, 0.05, 2),
        )
        for label, n_rows, n_files, n_file_days in (
            row.values() for row in exact_counts.to_pylist()
        )
    ]
    assert (
        collect_sorted_rows(history.approx_history_coverage(spark, folder)) == expected
    )


def select_scenarios_greedily(flows):
    """Select up to five scenarios from a day-by-member table (naive reference implementation)."""
    members = list(flows.columns)
    flows_by_member = {member: flows[member].to_numpy() for member in members}
    distances = {
        (a, b): np.abs(flows_by_member[a] - flows_by_member[b]).sum()
        for a in members
        for b in members
    }

    def find_first_argmin(candidates, cost_fn):
        costs = [cost_fn(candidate) for candidate in candidates]
        return next(
            candidate
            for candidate, cost in zip(candidates, costs)
            if cost <= min(costs) * (1 + 1e-9)
        )

    selected = []
    while len(selected) < min(5, len(members)):
        remaining = [member for member in members if member not in selected]
        selected.append(
            find_first_argmin(
                remaining,
                lambda candidate: sum(
                    min(distances[m, s] for s in [*selected, candidate])
                    for m in members
                ),
            )
        )
    assignments = [
        find_first_argmin(selected, lambda scenario: distances[member, scenario])
        for member in members
    ]
    return [
        (rank, scenario, assignments.count(scenario) / len(members))
        for rank, scenario in enumerate(selected, 1)
    ]


def test_scenario_reduction_matches_brute_force(spark, folder):
    flows = run_sql(folder, DAILY_MEMBER_FLOWS_SQL).to_pandas()
    expected = [
        (*forecast_key, *scenario)
        for forecast_key, rows in flows.groupby(["reach_id", "issue_date"])
        for scenario in select_scenarios_greedily(
            rows.pivot(index="flow_date", columns="member", values="flow_cmd").dropna(
                axis=1
            )
        )
    ]
    assert collect_sorted_rows(outlook.scenario_reduction(spark, folder)) == expected


def find_min_huber_loss(x, y):
    """Find the minimum mean Huber loss of a linear fit using nested golden-section search."""

    def minimize(objective, low=-200.0, high=200.0):
        for _ in range(45):
            left = low + 0.382 * (high - low)
            right = high - 0.382 * (high - low)
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: huber.mean_loss(y - intercept - slope * x, 0.25)
        )
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    noise=st.sampled_from([0, 0.1, 3, 30]),
    levels=st.integers(2, 40),
)
def test_huber_fit_minimizes_loss(seed, noise, levels):
    rng = np.random.default_rng(seed)
    x = np.resize(rng.normal(size=levels), 40)
    y = 1 + 2 * x + noise * rng.standard_t(2, size=40)
    intercept, slope = huber.fit(np.column_stack([np.ones(40), x]), y, 0.25)
    loss = huber.mean_loss(y - intercept - slope * x, 0.25)
    assert loss < 1e-12 or loss <= find_min_huber_loss(x, y) * (1 + 1e-5)


def test_power_law_fit_is_robust_to_outliers_and_skips_insufficient_data(spark):
    start_date = dt.date(2023, 1, 1)
    flows = np.arange(1.0, 61)
    readings = 86400 * 2 * flows**0.8
    readings[[7, 30]] *= 1000
    inputs = make_inputs(
        spark,
        registry=[("FITS", 1), ("SHORT", 1), ("FLAT", 2)],
        simulated=make_history_rows(1, start_date, [*flows, 0, 1, 1])
        + make_history_rows(2, start_date, [1] * 60),
        observed=[
            *make_history_rows(
                "FITS_FLOW_cmd.csv", start_date, [*readings, 1, -1, NAN]
            ),
            *make_history_rows("SHORT_FLOW_cmd.csv", start_date, readings[:29]),
            *make_history_rows("FLAT_FLOW_cmd.csv", start_date, readings),
        ],
    )
    min_loss = find_min_huber_loss(np.log(flows), np.log(readings / 86400))
    assert collect_sorted_rows(station_fits.fit_power_laws(inputs.history)) == [
        (
            "FITS",
            60,
            pytest.approx(np.log(2), 0.05),
            pytest.approx(0.8, 0.01),
            pytest.approx(min_loss),
        )
    ]


def make_seasonal_simulation(spark, peak_days):
    days = np.arange(365)
    rows = [
        row
        for reach, peak_day in enumerate(peak_days)
        for row in make_history_rows(
            reach, dt.date(2023, 1, 1), 0.8 + np.cos((days - peak_day) / 58)
        )
    ]
    zero_flow_rows = make_history_rows(-1, dt.date(2023, 1, 1), [0] * 365)
    short_history_rows = make_history_rows(-2, dt.date(2023, 1, 1), [1])
    return get_valid_simulation(
        make_dataframe(spark, "simulated", rows + zero_flow_rows + short_history_rows)
    )


def test_regime_clustering_converges_and_is_deterministic(spark, tmp_path):
    simulation_df = make_seasonal_simulation(
        spark, np.random.default_rng(4).uniform(0, 365, 40)
    )
    assignments = collect_sorted_rows(
        regimes.cluster_regimes(simulation_df, str(tmp_path / "a"))
    )
    assert assignments == collect_sorted_rows(
        regimes.cluster_regimes(simulation_df.repartition(5), str(tmp_path / "b"))
    )

    reaches, profiles, labels, distances = map(np.array, zip(*assignments))
    assert list(reaches) == list(range(40))
    centroids = np.array(
        [profiles[labels == regime].mean(axis=0) for regime in range(4)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(distance_matrix.argmin(axis=1), labels)
    np.testing.assert_allclose(distance_matrix.min(axis=1), distances, atol=1e-12)
    stored_centroids = collect_sorted_rows(
        regimes.centroids_table(spark, str(tmp_path / "a")).read()
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in stored_centroids], centroids, atol=1e-12
    )


def test_regime_count_does_not_exceed_distinct_profile_count(spark, tmp_path):
    assignments_df = regimes.cluster_regimes(
        make_seasonal_simulation(spark, [10, 10, 10, 200, 200]), str(tmp_path)
    )
    labels = [
        regime
        for _, regime in collect_sorted_rows(assignments_df, "reach_id", "regime")
    ]
    assert labels in ([0, 0, 0, 1, 1], [1, 1, 1, 0, 0])


def test_regime_clustering_converges_for_nearly_identical_profiles(spark, tmp_path):
    january_start = dt.date(2023, 1, 1)
    rows = [
        row
        for n in range(3)
        for row in make_history_rows(n, january_start, [n * 1e-37] * 31 + [1] * 334)
    ]
    simulation_df = get_valid_simulation(make_dataframe(spark, "simulated", rows))
    assignments_df = regimes.cluster_regimes(simulation_df, str(tmp_path))
    assert collect_sorted_rows(assignments_df, "regime") == [(0,), (1,), (2,)]
