"""Tests for the report queries on small inputs with hand-calculated expected results.

Input flows are in m3/s, so daily results are multiples of ``D``, the number of seconds per day.
"""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from freshet.functions import names
from freshet.operators import landing
from freshet.queries import (
    archive,
    bias,
    boundary,
    daily,
    downloads,
    high_flow,
    history,
    learning,
    outlook,
    stations,
    verification,
)
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    at,
    make_dataframe,
    collect_sorted_rows,
    make_history_rows,
    stat,
    make_ensemble_row,
    write_tables,
)

D = 86400
KM_PER_DEGREE = 6371 * math.pi / 180
OCTOBER_START = dt.date(2023, 10, 1)
EXAMPLES = {}


class WorkedExample(NamedTuple):
    query: object
    columns: str
    expected: list[tuple]
    tables: dict[str, list[tuple]]
    where: str


def example(query, columns, expected, where="true", registry=(("A", 1),), **tables):
    tables |= {"registry": list(registry), "requested": [row[:1] for row in registry]}
    EXAMPLES[query.__name__] = WorkedExample(query, columns, expected, tables, where)


def day(offset):
    return ISSUE_DATE + offset * DAY


def make_gauge_rows(start_date, flows, station_id="A"):
    return make_history_rows(
        f"{station_id}_FLOW_cmd.csv", start_date, [flow and D * flow for flow in flows]
    )


def make_archive_row(
    station_id, issue_date, body, folder="forecasted_boundary_10_2024"
):
    return f"{folder}/{station_id}_FLOW_cmd_forecast_{issue_date:%Y%m%d}.csv", body


def make_boundary_csv(replacement=("", ""), n_days=16):
    """Build a boundary CSV with all flows set to 2, optionally corrupted by one replacement."""
    header = ",".join(
        ["date", *names.DAILY_MEMBER_HEADERS, *names.DAILY_STATISTIC_HEADERS]
    )
    daily_sums = [16] * 6 + [8] * 9 + [2]
    lines = [f"{day(n)},{'2,' * 53}{daily_sums[n]},2,2" for n in range(n_days)]
    return "\n".join([header, *lines]).replace(*replacement, 1)


ONE_TO_TEN_HISTORY = make_history_rows(1, OCTOBER_START, list(range(1, 11)))

# Statistics across members

example(
    daily.ensemble_step_stats,
    "ts n_members flow_max flow_p75 flow_avg flow_p25 flow_min",
    [(at(0), 4, 10, 5.5, 3, 0.5, -4), (at(6), 51, 51, 38.5, 26, 13.5, 1)],
    ensembles=[
        make_ensemble_row(0, [10, -4, 2, 4]),
        make_ensemble_row(3, [1, NAN]),
        make_ensemble_row(6, [*range(1, 52), 999]),
    ],
)
example(
    boundary.boundary_from_members,
    "ensemble_01 ensemble_02 ensemble_03 flow_max flow_p75 flow_avg flow_p25 flow_min",
    [(D, 5 * D, None, 6 * D, 3.5 * D, 2 * D, 1.5 * D, 0)],
    ensembles=[make_ensemble_row(0, [-4, 4]), make_ensemble_row(3, [2, 6])],
)

# Downloads

example(
    downloads.day_mismatches,
    "reach_id n_member_days n_stat_days only_members only_stats same_count",
    [(1, 2, 2, [day(1)], [day(2)], True), (2, 0, 1, [], [ISSUE_DATE], False)],
    ensembles=[
        make_ensemble_row(0, [1]),
        make_ensemble_row(24, [1]),
        make_ensemble_row(0, [NAN], 2),
        make_ensemble_row(0, [1], 3),
    ],
    stats=[stat(0, 1), stat(48, 1), stat(0, 1, 2), stat(21, 1, 3)],
)
example(
    downloads.forecast_completeness,
    "n_rows n_loads n_steps n_kept n_lacking n_negative has_high_res",
    [(5, 2, 3, 2, 84, 1, True)],
    ensembles=[
        *[make_ensemble_row(0, [-1, -1])] * 2,
        make_ensemble_row(0, [-1, 1], load=10),
        make_ensemble_row(1, [1, 1]),
        make_ensemble_row(3, [None] * 51 + [-5]),
    ],
)
example(
    downloads.stats_reconciliation,
    "n_compared n_only_members n_only_stats n_disagreeing max_abs_diff",
    [(2, 1, 1, 1, 1.5)],
    ensembles=[
        make_ensemble_row(0, [101]),
        make_ensemble_row(3, [101.5]),
        make_ensemble_row(6, [1]),
    ],
    stats=[stat(0, 100), stat(3, 100), stat(6, NAN), stat(9, 1)],
)
example(
    downloads.resend_changes,
    "loaded_at previous_loaded_at n_shared n_added n_absent n_changed max_abs_change",
    [(at(10), at(9), 2, 1, 1, 1, 3)],
    ensembles=[
        *(
            make_ensemble_row(0, [1, NAN]),
            make_ensemble_row(3, [1, 2]),
            make_ensemble_row(6, [1]),
        ),
        *(
            make_ensemble_row(0, [1], load=10),
            make_ensemble_row(3, [1, 5], load=10),
            make_ensemble_row(9, [1], load=10),
        ),
    ],
)
example(
    downloads.refetch_list,
    "reach_id issue_date product reason n_stations",
    [
        (1, day(1), "ensembles", "absent", 2),
        (1, day(1), "stats", "absent", 2),
        (1, day(2), "ensembles", "unusable", 2),
        (2, day(2), "ensembles", "absent", 1),
        (2, day(2), "stats", "absent", 1),
    ],
    registry=[("A", 1), ("B", 1), ("C", 2)],
    ensembles=[make_ensemble_row(0, [1]), make_ensemble_row(0, [], issue=day(2))],
    stats=[stat(0, 1), stat(0, 1, issue=day(2))],
)
example(
    downloads.daily_stats_as_issued,
    "flow_date issued_mean final_mean final_max loaded_later",
    [
        (ISSUE_DATE, D, 2 * D, 3 * D, True),
        (day(1), D, D, D, False),
        (day(2), None, D, D, True),
    ],
    stats=[
        *(stat(0, 1), stat(3, 1), stat(3, 3, load=24)),
        *(stat(24, 1, load=23.99), stat(48, 1, load=24)),
    ],
)

# High flow: nine of the ten simulated days are at or below 9.

example(
    high_flow.high_flow_probability,
    "reach_id level_cms n_members n_above probability",
    [(1, 9, 4, 1, 0.25)],
    ensembles=[
        make_ensemble_row(0, [8, 9, 9, 10]),
        make_ensemble_row(0, [99], reach=2),
    ],
    simulated=ONE_TO_TEN_HISTORY,
)
example(
    high_flow.high_flow_episodes,
    "start_date end_date n_days peak_probability peak_date excess_m3",
    [
        (ISSUE_DATE, day(2), 3, 1, day(1), (1 + 2 + 1) * D),
        (day(4), day(4), 1, 0.5, day(4), 2 * D),
    ],
    ensembles=[
        make_ensemble_row(24 * n, flows)
        for n, flows in enumerate(
            [[11, 0], [10, 12], [10, 10], [NAN, 99], [13, 9], [9, 9]]
        )
    ],
    simulated=ONE_TO_TEN_HISTORY,
)
example(
    high_flow.top_high_flow_reaches,
    "place reach_id normal_cmd ratio",
    [
        (1, 2, 2 * D, 4),
        (2, 3, 2 * D, 4),
        (3, 6, 2 * D, 3),
        (4, 5, 2 * D, 2),
        (5, 1, 2 * D, 1),
    ],
    stats=[stat(0, flow, reach) for reach, flow in enumerate([99, 2, 8, 8, 1, 4, 6])],
    simulated=[
        row
        for reach in range(1, 7)
        for row in make_history_rows(reach, OCTOBER_START, [-9, 4, NAN])
    ],
)
example(
    high_flow.forecast_seasonal_percentile,
    "flow_date n_days normal_cmd season_pct",
    [(ISSUE_DATE, 4, 3 * D, 37.5), (day(5), 0, None, None)],
    stats=[stat(0, 2), stat(5 * 24, 2)],
    simulated=make_history_rows(1, OCTOBER_START, [-1, 2, 4, 6])
    + make_history_rows(1, day(-9), [100]),
)
example(
    high_flow.return_period_flows,
    "return_years n_years flow_cms",
    [(2, 2, 20 - 0.1642843 * 200**0.5), (100, 2, 20 + 3.1366684 * 200**0.5)],
    where="return_years IN (2, 100)",
    simulated=[
        row
        for year, flows in [(2020, [10] * 300), (2021, [30] * 300), (2022, [999] * 299)]
        for row in make_history_rows(1, dt.date(year, 1, 1), flows)
    ],
)
example(
    high_flow.flood_level_chances,
    "return_years probability first_date",
    [(2, 0.5, ISSUE_DATE), (10, 0.25, day(1)), (100, 0, None)],
    where="return_years IN (2, 10, 100)",
    ensembles=[
        make_ensemble_row(0, [18, 18, 1, 1]),
        make_ensemble_row(24, [1, 40, 17, 1]),
    ],
    simulated=EXAMPLES["return_period_flows"].tables["simulated"],
)

# Outlooks

example(
    outlook.continuous_station_series,
    "flow_date flow_cmd source issue_date",
    [
        (ISSUE_DATE, -D, "observed", None),
        (day(1), 3 * D, "forecast", day(1)),
        (day(2), 2 * D, "forecast", ISSUE_DATE),
    ],
    observed=make_gauge_rows(ISSUE_DATE, [-1, NAN]),
    stats=[
        *(stat(hours, 2) for hours in (0, 24, 48)),
        *(stat(0, 3, issue=day(1)), stat(24, NAN, issue=day(1))),
    ],
)
example(
    outlook.forecast_revisions,
    "issue_date previous_issue_date previous_mean ratio low_so_far high_so_far",
    [
        (ISSUE_DATE, None, None, None, 4 * D, 4 * D),
        (day(2), ISSUE_DATE, 4 * D, 0, 0, 4 * D),
        (day(3), day(2), 0, None, 0, 6 * D),
    ],
    stats=[stat(72, 4), stat(24, 0, issue=day(2)), stat(0, 6, issue=day(3))],
)
example(
    outlook.cumulative_volume_bands,
    "flow_date n_days volume_min volume_p25 volume_mean volume_p75 volume_max",
    [
        (ISSUE_DATE, 1, D, 2 * D, 3 * D, 4 * D, 5 * D),
        (day(2), 2, 6 * D, 7 * D, 8 * D, 9 * D, 10 * D),
    ],
    ensembles=[
        make_ensemble_row(0, [1, 5]),
        make_ensemble_row(24, [NAN, 7]),
        make_ensemble_row(48, [9, 1]),
    ],
)
example(
    outlook.system_total_flow,
    "member n_reaches reach_total_cmd n_stations station_total_cmd",
    [(1, 2, 11 * D, 3, 12 * D), (2, 1, 2 * D, 2, 4 * D)],
    registry=[("A", 1), ("B", 1), ("C", 2)],
    ensembles=[
        make_ensemble_row(0, [1, 2]),
        make_ensemble_row(0, [10], 2),
        make_ensemble_row(0, [100], 3),
    ],
)
example(
    outlook.peak_flow_outlook,
    "peak_min peak_median peak_max earliest_peak_ts median_peak_ts latest_peak_ts top_member",
    [(0, 3, 7, at(0), at(0), at(6), 2)],
    ensembles=[
        make_ensemble_row(0, [3, 1, 1, -2]),
        make_ensemble_row(3, [3, 7, 1, -1]),
        make_ensemble_row(6, [1, 7, 7, -3]),
    ],
)
example(
    outlook.lagged_ensemble,
    "issue_date n_issues n_values flow_mean flow_p10 flow_p50",
    [
        (ISSUE_DATE, 1, 1, 10 * D, 10 * D, 10 * D),
        (day(1), 2, 3, 4 * D, D, D),
        (day(3), 2, 4, 3 * D, D, 2 * D),
    ],
    ensembles=[
        make_ensemble_row(72, [10]),
        make_ensemble_row(48, [1, 1], issue=day(1)),
        make_ensemble_row(0, [3, 7], issue=day(3)),
    ],
)
example(
    outlook.time_weighted_daily_volume,
    "flow_date covered_hours volume_m3",
    [(ISSUE_DATE, 12, 0.5 * D), (day(1), 24, 4 * D), (day(2), 24, 8 * D)],
    ensembles=[
        make_ensemble_row(12, [-3]),
        make_ensemble_row(36, [NAN]),
        make_ensemble_row(72, [10]),
    ],
)
example(
    outlook.high_res_comparison,
    "flow_date n_steps high_res_cmd n_members ensemble_mean_cmd n_below",
    [(ISSUE_DATE, 2, 5 * D, 51, 26 * D, 4), (day(1), 1, D, 0, None, 0)],
    ensembles=[
        make_ensemble_row(0, [*range(1, 52), 10]),
        make_ensemble_row(1, [None] * 51 + [-4]),
        make_ensemble_row(24, [None] * 51 + [1]),
    ],
)

# Verification

example(
    verification.flow_duration_curves,
    "exceedance_pct n_days obs_cms sim_cms",
    [(25, 3, 30, 2.5), (90, 3, 12, 1.2)],
    where="exceedance_pct IN (25, 90)",
    observed=make_gauge_rows(OCTOBER_START, [40, 10, 20, 999]),
    simulated=make_history_rows(1, OCTOBER_START, [1, 2, 3]),
)
example(
    verification.simulation_skill,
    "station_id n_days obs_mean sim_mean rmse correlation nse",
    [("A", 2, 2, 3, 1, 1, 0), ("B", 2, 3, 3, 1, None, None)],
    registry=[("A", 1), ("B", 1)],
    observed=make_gauge_rows(OCTOBER_START, [1, 3])
    + make_gauge_rows(OCTOBER_START, [3, 3], "B"),
    simulated=make_history_rows(1, OCTOBER_START, [2, 4]),
)
example(
    verification.forecast_error_by_lead,
    "lead_days n_cases mean_error mae rmse n_in_range persistence_mae",
    [(0, 2, -3 * D, 4 * D, 5 * D, 0, 8 * D), (1, 1, 0, 0, 0, 1, None)],
    observed=make_gauge_rows(ISSUE_DATE, [1, 9]),
    stats=[stat(0, 2), stat(24, 9), stat(0, 2, issue=day(1))],
)
example(
    verification.ensemble_crps,
    "lead_days n_cases crps rmse spread",
    [(0, 1, (2 - 1) * D, D, 2 * D)],
    observed=make_gauge_rows(ISSUE_DATE, [2]),
    ensembles=[make_ensemble_row(0, [5, 1])],
)
example(
    verification.rank_histogram,
    "n_members obs_rank n_cases",
    [(3, 0, 0), (3, 1, 1), (3, 2, 1), (3, 3, 0)],
    registry=[("A", 1), ("B", 1)],
    observed=make_gauge_rows(ISSUE_DATE, [0]) + make_gauge_rows(ISSUE_DATE, [5], "B"),
    ensembles=[make_ensemble_row(0, [0, 0, 5])],
)
example(
    verification.high_flow_reliability,
    "lead_days chance_bin n_cases n_high mean_probability brier",
    [(0, 9, 1, 0, 1, 1), (1, 2, 1, 1, 0.25, 0.75**2)],
    observed=make_gauge_rows(day(-8), list(range(1, 11))),
    ensembles=[make_ensemble_row(0, [10, 10]), make_ensemble_row(24, [10, 1, 1, 1])],
    simulated=ONE_TO_TEN_HISTORY,
)
example(
    verification.correction_benefit,
    "n_cases n_corrected mae_raw mae_corrected",
    [(3, 2, (3 + 6 + 3) / 3 * D, (0 + 1 + 3) / 3 * D)],
    observed=make_gauge_rows(OCTOBER_START, [2 * n for n in range(31)])
    + make_gauge_rows(day(3), [6, 11, 4]),
    simulated=make_history_rows(1, OCTOBER_START, list(range(31))),
    stats=[stat(72, 2), stat(75, 4), stat(96, 5), stat(120, 1)],
)
example(
    verification.bias_cross_validation,
    "held_out_year n_days n_corrected mae_raw mae_corrected",
    [(2023, 30, 0, 14.5, 14.5), (2024, 2, 2, 11, 1)],
    observed=make_gauge_rows(OCTOBER_START, [2 * n for n in range(30)])
    + make_gauge_rows(ISSUE_DATE, [20, 22]),
    simulated=make_history_rows(1, OCTOBER_START, list(range(30)))
    + make_history_rows(1, ISSUE_DATE, [10, 10]),
)
example(
    learning.running_bias_correction,
    "issue_date bias_cms corrected_cmd",
    [(day(-3), None, 5 * D), (day(-2), 10, 0), (ISSUE_DATE, 9, 3 * D)],
    observed=make_gauge_rows(day(-3), [0, NAN, 10, 500]),
    simulated=make_history_rows(1, day(-3), [10] * 4),
    stats=[stat(0, 5, issue=day(-3)), stat(0, 5, issue=day(-2)), stat(0, 12)],
)

# Stations, all at the same longitude

example(
    stations.registry_audit,
    "station_id nearest_reach_id distance_km status",
    [
        ("A", 1, 0, "agrees"),
        ("B", 2, KM_PER_DEGREE, "differs"),
        ("C", None, None, "no_location"),
        ("D", 1, None, "unknown_reach"),
    ],
    registry=[("A", 1), ("B", 1), ("C", 1), ("D", 9)],
    catalogue=[(n, name, "SW", n % 2, 5, None, None) for n, name in enumerate("ABD")],
    reaches=[(1, 0, 5), (2, 1, 5)],
)
example(
    bias.nearest_donor_gauge,
    "station_id donor_id distance_km donor_months same_reach",
    [("C", "A", 0.25 * KM_PER_DEGREE, 1, False), ("D", None, None, None, None)],
    registry=[("A", 1), ("B", 1), ("C", 2), ("D", 1)],
    catalogue=[
        (n, name, "SW", latitude, 5, None, None)
        for n, (name, latitude) in enumerate(zip("ABCD", [0.25, -0.25, 0, 0.75]))
    ],
    observed=make_gauge_rows(OCTOBER_START, [1] * 30)
    + make_gauge_rows(OCTOBER_START, [1] * 30, "B"),
    simulated=make_history_rows(1, OCTOBER_START, [1] * 30),
)

# Gauge history

example(
    history.history_file_conflicts,
    "station_id file_name n_files owner_id",
    [("S1", "S10_FLOW_cmd.csv", 2, "S10")],
    registry=[("S1", 1), ("S10", 1)],
    observed=make_gauge_rows(ISSUE_DATE, [1], "S1")
    + make_gauge_rows(ISSUE_DATE, [1], "S10"),
)
example(
    history.history_coverage,
    "n_days n_missing first_date last_date n_gaps longest_gap months_ready",
    [(32, 2, OCTOBER_START + DAY, OCTOBER_START + 40 * DAY, 2, 7, 1)],
    observed=make_gauge_rows(OCTOBER_START, [None, *[1] * 30, NAN, 1])
    + make_gauge_rows(OCTOBER_START + 40 * DAY, [1]),
)
example(
    history.history_suspect_values,
    "flow_date reason",
    [
        (ISSUE_DATE, "negative"),
        (day(4), "spike"),
        *((day(n), "stuck") for n in range(12, 19)),
    ],
    observed=make_gauge_rows(
        ISSUE_DATE, [-1, 1, 10, 1, 11, 1, *[2] * 6, *[3] * 7, *[0] * 7]
    ),
)
example(
    history.history_gap_fill,
    "flow_date flow_cmd source",
    [
        (ISSUE_DATE, 0, "observed"),
        *((day(n), n * D, "interpolated") for n in range(1, 8)),
        (day(8), 8 * D, "observed"),
        *((day(n), None, "gap") for n in range(9, 17)),
        (day(17), D, "observed"),
    ],
    observed=make_gauge_rows(ISSUE_DATE, [0, NAN])
    + make_gauge_rows(day(8), [8])
    + make_gauge_rows(day(17), [1, None]),
)

# Archive

example(
    archive.archive_gaps,
    "station_id gap_start gap_end n_days",
    [("A", day(2), day(5), 4)],
    archive=[
        make_archive_row("A", day(n), body)
        for n, body in [(0, "x"), (1, "x"), (3, ""), (6, "x")]
    ],
)
example(
    archive.archive_shared_reach_check,
    "reach_id n_stations n_versions n_deviating",
    [(1, 3, 2, 1)],
    registry=[("A", 1), ("B", 1), ("C", 1), ("D", 2)],
    archive=[
        *(
            make_archive_row(name, ISSUE_DATE, body)
            for name, body in zip("ABCD", [None, "", "x", "y"])
        ),
        make_archive_row("A", ISSUE_DATE, "z", folder="_old"),
    ],
)
example(
    archive.archive_forecast_skill,
    "issue_month n_issues n_cases mean_error mae",
    [(dt.date(2024, 10, 1), 1, 2, -1, 3)],
    observed=make_history_rows("A_FLOW_cmd.csv", ISSUE_DATE, [1, 9, 9]),
    archive=[
        make_archive_row(
            "A",
            ISSUE_DATE,
            f"date,ensemble_01_m^3/d,ensemble_02_m^3/d\n{ISSUE_DATE},2,4\n{day(1)},5,\n{day(2)},nan,\n",
        )
    ],
)
AUDIT_CASES = {
    "average": make_archive_row("A", ISSUE_DATE, make_boundary_csv((",16,", ",2,"))),
    "days": make_archive_row("B", ISSUE_DATE, make_boundary_csv(n_days=15)),
    "header": make_archive_row(
        "C", ISSUE_DATE, make_boundary_csv(("ensemble_51", "ensemble_52"))
    ),
    "misfiled": make_archive_row(
        "D", ISSUE_DATE, make_boundary_csv(), folder="forecasted_boundary_11_2024"
    ),
    "ok": make_archive_row("E", ISSUE_DATE, make_boundary_csv()),
    "order": make_archive_row(
        "F", ISSUE_DATE, make_boundary_csv((",16,2,2", ",16,2,3"))
    ),
    "stray": ("notes.txt", make_boundary_csv()),
    "values": make_archive_row("G", ISSUE_DATE, make_boundary_csv((",2,", ",-2,"))),
}
example(
    archive.archive_audit,
    "verdict file_path",
    [(verdict, path) for verdict, (path, _) in AUDIT_CASES.items()],
    archive=list(AUDIT_CASES.values()),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, since a single example leaves most cores idle."""

    def run_example(example, folder):
        result_df = example.query(spark, write_tables(folder, example.tables))
        return collect_sorted_rows(
            result_df.filter(example.where), *example.columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, example, tmp_path_factory.mktemp(name))
            for name, example in EXAMPLES.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    def approx_if_float(value):
        return (
            pytest.approx(value, abs=1e-9, rel=1e-6) if type(value) is float else value
        )

    actual = [tuple(map(approx_if_float, row)) for row in results[name].result()]
    assert actual == EXAMPLES[name].expected


def test_complete_stats_row_requires_all_values_except_high_res(spark):
    header = ",".join(
        label + names.PER_SECOND for label in names.STATISTIC_HEADERS.values()
    )
    csv_values = ["1,1,1,1,1,1,1", "1,1,1,1,1,,1", "1,nan,1,1,1,1,1", "1,1,1,1,1,1,"]
    lines = [
        f"{ISSUE_DATE} 0{hour}:00:00+00:00,{line}"
        for hour, line in enumerate(csv_values)
    ]
    body = "\n".join([f"datetime,{header},flow_med_m^3/s", *lines])
    validated_df = landing.validate_files(
        make_dataframe(spark, "landing", [(1, 1, ISSUE_DATE, "stats", body, at(9))])
    )
    complete_flags = [
        complete
        for _, complete in collect_sorted_rows(
            landing.stat_rows(validated_df), "ts", "complete"
        )
    ]
    assert complete_flags == [True, True, False, False]
