"""Tests for failure recovery and idempotency of the jobs that maintain stored tables."""

import datetime as dt
from pathlib import Path

from freshet.operators import bias, landing
from freshet.plans import history, ingest, monthly
from freshet.plans.backfill import BoundaryStore, backfill
from freshet.plans.inputs import Inputs
from freshet.queries.landing import LANDED_ENSEMBLES_SQL
from freshet.sources.landing import load_responses
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopped_at_commit
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    at,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    make_history_rows,
    stat,
    make_ensemble_row,
)

ISSUE_DATES = [ISSUE_DATE + n * DAY for n in range(3)]
NEW_YEARS_EVE = dt.date(2022, 12, 31)
HOURS_PER_MONTH = 24 * 31


def make_forecast_inputs(spark, flow):
    return make_inputs(
        spark,
        registry=[("A", 1), ("DRY", 2)],
        ensembles=[
            make_ensemble_row(0, [flow], issue=issue_date) for issue_date in ISSUE_DATES
        ],
        stats=[stat(0, flow, issue=issue_date) for issue_date in ISSUE_DATES],
    )


def read_first_member_flows(store):
    return [
        flow / 86400
        for _, flow in collect_sorted_rows(
            store.boundary.read(), "issue_date", "ensemble_01"
        )
    ]


def count_commits(folder):
    return len(list(folder.rglob("*.json")))


def test_interrupted_backfill_resumes_with_pending_dates(spark, tmp_path):
    with stopped_at_commit(2, "boundary"):
        backfill(make_forecast_inputs(spark, 1.0), str(tmp_path), dates_per_commit=2)
    assert read_first_member_flows(BoundaryStore(spark, str(tmp_path))) == [1, 1]

    store = backfill(make_forecast_inputs(spark, 2.0), str(tmp_path))
    assert read_first_member_flows(store) == [1, 1, 2]
    assert collect_sorted_rows(store.rejects.read()) == [
        ("DRY", issue_date, 2, "no_forecast") for issue_date in ISSUE_DATES
    ]
    assert read_first_member_flows(
        backfill(make_forecast_inputs(spark, 3.0), str(tmp_path))
    ) == [3, 3, 3]


def test_bias_corrected_backfill_resumes_with_original_curves(spark, tmp_path):
    def make_gauged_inputs(bias_factor):
        october = dt.date(2023, 10, 1)
        readings = make_history_rows(
            "A_FLOW_cmd.csv", october, [86400 * bias_factor * n for n in range(31)]
        )
        return make_forecast_inputs(spark, 15.0).replacing(
            observed=make_dataframe(spark, "observed", readings),
            simulated=make_dataframe(
                spark, "simulated", make_history_rows(1, october, list(range(31)))
            ),
        )

    with stopped_at_commit(2, "boundary"):
        backfill(
            make_gauged_inputs(2),
            str(tmp_path),
            bias_corrected=True,
            dates_per_commit=2,
        )
    for expected in (30, 45):
        store = backfill(make_gauged_inputs(3), str(tmp_path), bias_corrected=True)
        assert read_first_member_flows(store) == [expected] * 3


def test_rerun_overwrites_or_clears_only_requested_date(spark, tmp_path):
    backfill(make_forecast_inputs(spark, 1.0), str(tmp_path))
    assert read_first_member_flows(
        backfill(make_forecast_inputs(spark, 2.0), str(tmp_path), ISSUE_DATES[1:2])
    ) == [1, 2, 1]
    store = backfill(make_forecast_inputs(spark, NAN), str(tmp_path), ISSUE_DATES[:1])
    assert read_first_member_flows(store) == [2, 1]
    assert store.rejects.read().count() == 4


def test_history_stays_readable_and_resumes_after_interruption(spark, tmp_path):
    observed_rows = [
        *make_history_rows("f", NEW_YEARS_EVE, [1, 2, 3]) * 2,
        *make_history_rows("f", NEW_YEARS_EVE, [4], load=1),
        *make_history_rows("f", NEW_YEARS_EVE + DAY, [NAN], load=HOURS_PER_MONTH),
    ]
    with stopped_at_commit(2):
        history.refresh_history(
            make_dataframe(spark, "observed", observed_rows), str(tmp_path)
        )
    stored_df = history.refresh_history(
        make_dataframe(spark, "observed", []), str(tmp_path)
    )
    assert collect_sorted_rows(stored_df, "flow_cmd") == [(2,), (3,), (4,)]

    expected = [
        (4, at(1), at(0), 2),
        (None, at(HOURS_PER_MONTH), at(0), 2),
        (3, at(0), at(0), 1),
    ]
    resumed_df = history.refresh_history(
        make_dataframe(spark, "observed", observed_rows), str(tmp_path)
    )
    assert [row[2:] for row in collect_sorted_rows(resumed_df)] == expected
    assert count_commits(tmp_path) == 2

    replayed_df = history.refresh_history(
        make_dataframe(spark, "observed", observed_rows[3:7]), str(tmp_path)
    )
    assert [row[2:] for row in collect_sorted_rows(replayed_df)] == expected
    assert count_commits(tmp_path) == 3


def test_simulation_cache_keeps_earliest_loads_after_interruption_and_rerun(
    spark, tmp_path
):
    simulated_rows = make_history_rows(
        1, NEW_YEARS_EVE, [NAN, -1]
    ) * 2 + make_history_rows(1, NEW_YEARS_EVE, [7, 8, 9], HOURS_PER_MONTH)
    simulated_df = make_dataframe(spark, "simulated", simulated_rows)
    with stopped_at_commit(2):
        history.sync_simulation_cache(simulated_df, str(tmp_path))
    for source_df in (simulated_df, simulated_df.union(simulated_df)):
        cache_df = history.sync_simulation_cache(source_df, str(tmp_path))
        assert [row[2:] for row in collect_sorted_rows(cache_df)] == [
            (None, at(0)),
            (-1, at(0)),
            (9, at(HOURS_PER_MONTH)),
        ]
    assert_same_rows(history.sync_simulation_cache(simulated_df, None), cache_df)


def make_landing_df(spark, load_hour=10):
    # Synthetic response bodies, some of them intentionally malformed.
    parseable_body = (
        "datetime,ensemble_02_m^3/s,ensemble_01_m^3/s\r\n"
        "2024-10-27 00:00:00+00:00,9,9\r\n"
        "2024-10-27 24:00:00+00:00,1,1\r\n"
        "2024-10-27 03:00:00+00:00,NaN,-1e-3\r\n\r\n"
        "2024-10-27 00:00:00+00:00,2,1\r\n"
        "2024-10-27 00:00:00+00:00,8, 8\r\n"
    )
    bodies = [parseable_body, "<html>", None, "datetime,ensemble_02_m^3/s\n"]
    return make_dataframe(
        spark,
        "landing",
        [
            (file_id, 1, ISSUE_DATE, "ensembles", body, at(load_hour))
            for file_id, body in enumerate(bodies)
        ],
    )


def test_ingest_is_idempotent_for_valid_and_quarantined_rows(spark, tmp_path):
    for _ in range(2):
        ingested_df = ingest.ingest(make_landing_df(spark), str(tmp_path), "ensembles")
    assert collect_sorted_rows(ingested_df, "ts", "flows") == [
        (at(0), [1, 2]),
        (at(3), [-0.001, None]),
    ]
    quarantine_df = ingest.get_quarantine_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(quarantine_df, "file_id", "status", "text") == [
        (0, "bad_line", "2024-10-27 00:00:00+00:00,8, 8"),
        (0, "bad_line", "2024-10-27 24:00:00+00:00,1,1"),
        (1, "bad_header", "<html>"),
        (2, "empty", None),
        (3, "bad_header", "datetime,ensemble_02_m^3/s\n"),
    ]


def test_incremental_ingest_skips_processed_files_and_quarantines_invalid_names(
    spark, tmp_path, monkeypatch
):
    date_folder = tmp_path / "in" / "ensembles" / str(ISSUE_DATE)
    date_folder.mkdir(parents=True)
    loaded_batches = []

    def spy_load_responses(listing, folder):
        loaded_batches.append([Path(row.file_path).name for row in listing.collect()])
        return load_responses(listing, folder)

    monkeypatch.setattr(ingest, "load_responses", spy_load_responses)
    file_batches = [
        ["1_2024-10-27T090000_1.csv", "copy of 1.csv"],
        ["1_2024-10-27T100000_2.csv"],
    ]
    for file_names in file_batches:
        for file_name in file_names:
            (date_folder / file_name).write_text(
                "datetime,ensemble_01_m^3/s\n2024-10-27 00:00:00+00:00,1\n"
            )
        ingested_df = ingest.ingest_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/raw", "ensembles"
        )
    assert list(map(sorted, loaded_batches)) == file_batches
    assert collect_sorted_rows(ingested_df, "file_id") == [(1,), (2,)]
    quarantine_df = ingest.get_quarantine_table(spark, f"{tmp_path}/raw").read()
    misnamed_path = f"ensembles/{ISSUE_DATE}/copy of 1.csv"
    assert collect_sorted_rows(quarantine_df, "status", "text") == [
        ("bad_name", misnamed_path)
    ]


def test_incremental_monthly_runs_match_full_curve_fit(spark, tmp_path):
    october = dt.date(2023, 10, 1)
    november = dt.date(2023, 11, 1)
    flows = list(range(92))
    monthly_batches = [
        (
            make_history_rows("A_FLOW_cmd.csv", october, flows),
            make_history_rows(1, october, flows),
        ),
        (make_history_rows("A_FLOW_cmd.csv", october, [9e6], HOURS_PER_MONTH), []),
        ([], make_history_rows(1, november, [500], 2 * HOURS_PER_MONTH)),
    ]

    def make_batch_inputs(*batches):
        observed_rows, simulated_rows = (
            sum(row_lists, []) for row_lists in zip(*batches)
        )
        return make_inputs(
            spark, registry=[("A", 1)], observed=observed_rows, simulated=simulated_rows
        )

    initial_curves_df = monthly.run_monthly(
        make_batch_inputs(monthly_batches[0]), str(tmp_path)
    )
    with stopped_at_commit(1, "curves"):
        monthly.run_monthly(make_batch_inputs(monthly_batches[1]), str(tmp_path))
    updated_curves_df = monthly.run_monthly(
        make_batch_inputs(monthly_batches[2]), str(tmp_path)
    )
    assert_same_rows(
        bias.explode_knots(updated_curves_df),
        bias.explode_knots(make_batch_inputs(*monthly_batches).curves),
    )
    assert collect_sorted_rows(updated_curves_df, "cal_month", "refitted") == [
        (10, True),
        (11, True),
        (12, False),
    ]
    assert (
        len({*initial_curves_df.inputFiles()} & {*updated_curves_df.inputFiles()}) == 1
    )


def test_parsed_edge_case_responses_match_reference_sql(spark, awkward_folder):
    parsed_df = landing.ensemble_rows(
        landing.validate_files(Inputs(spark, awkward_folder)["landing"])
    )
    assert_same_rows(parsed_df, run_sql(awkward_folder, LANDED_ENSEMBLES_SQL))


def test_merge_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, tmp_path
):
    existing_rows = [
        make_ensemble_row(0, [5.0]),
        make_ensemble_row(3, [5.0], load=10),
        make_ensemble_row(6, []),
        make_ensemble_row(0, [NAN], issue=ISSUE_DATES[1]),
    ]
    ingest.upsert_ensembles(
        make_dataframe(spark, "ensembles", existing_rows), str(tmp_path)
    )
    with stopped_at_commit(1, "current_ensembles"):
        ingest.merge_landed(make_landing_df(spark), str(tmp_path))

    for outcome in ("updated", "stale"):
        merged_df = ingest.merge_landed(make_landing_df(spark), str(tmp_path))
        assert collect_sorted_rows(merged_df, "ts", "flows", "outcome") == [
            (at(0), [1, 2], outcome),
            (at(3), [5], "stale"),
            (at(6), [], "untouched"),
            (at(24), [None], "untouched"),
        ]
    assert len(list(tmp_path.rglob(f"issue_date={ISSUE_DATES[1]}"))) == 1
