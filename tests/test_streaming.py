"""Tests for the streaming jobs with late files, revisions, interruptions and restarts."""

import itertools

import pyarrow.parquet as pq
import pytest

from freshet.operators import daily
from freshet.plans.inputs import Inputs
from freshet.queries.boundary import BOUNDARY_BACKFILL_SQL, STATION_REJECTS_SQL
from freshet.streaming.archive import ArchiveUpdate
from freshet.streaming.forecasts import DailyStats, HighFlowAlerts, LatestOutlook
from freshet.streaming.job import read_ensemble_stream, read_stats_stream
from freshet.streaming.monitoring import IssueReadiness, LoadMonitor
from tests import awkward
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopped_at_commit
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    make_arrow_table,
    at,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    stat,
    make_ensemble_row,
)


class StreamHarness:
    """File source directories for ensembles and stats, plus a working directory for the job."""

    def __init__(self, spark, folder):
        self._folder = folder
        self._numbers = itertools.count()
        self.job_folder = str(folder / "job")
        for name in ("ensembles", "stats"):
            (folder / name).mkdir()
        self.ensembles = read_ensemble_stream(spark, str(folder / "ensembles"))
        self.stats = read_stats_stream(spark, str(folder / "stats"))

    def deliver(self, **tables):
        for name, rows in tables.items():
            path = self._folder / name / f"{next(self._numbers)}.parquet"
            pq.write_table(make_arrow_table(name, rows), path)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_archive_matches_batch_result_regardless_of_arrival_order(
    spark, awkward_folder, inbox
):
    rows = awkward.tables()
    inputs = Inputs(spark, awkward_folder)

    def run_job():
        job = ArchiveUpdate(inputs, inbox.job_folder)
        job.catch_up(inbox.ensembles, inbox.stats)
        return job.store

    inbox.deliver(ensembles=rows["ensembles"][::2])
    run_job()
    inbox.deliver(ensembles=rows["ensembles"][1::2], stats=rows["stats"][::2])
    with stopped_at_commit(1, "stats"):
        run_job()
    inbox.deliver(stats=rows["stats"][1::2])
    store = run_job()
    boundary_df = store.boundary.read().drop("bias_corrected", "further_members")
    assert_same_rows(boundary_df, run_sql(awkward_folder, BOUNDARY_BACKFILL_SQL))
    assert_same_rows(store.rejects.read(), run_sql(awkward_folder, STATION_REJECTS_SQL))

    files = sorted(store.boundary.read().inputFiles())
    assert sorted(run_job().boundary.read().inputFiles()) == files


def test_forecast_is_archived_only_while_ensemble_and_stats_days_match(spark, inbox):
    job = ArchiveUpdate(make_inputs(spark, registry=[("A", 1)]), inbox.job_folder)
    deliveries = [
        (
            {
                "ensembles": [
                    make_ensemble_row(0, [1.0]),
                    make_ensemble_row(24, [1.0]),
                ],
                "stats": [stat(0, 1.0)],
            },
            0,
        ),
        ({"stats": [stat(24, 1.0)]}, 2),
        ({"ensembles": [make_ensemble_row(24, [NAN], load=99)]}, 0),
    ]
    for tables, expected_days in deliveries:
        inbox.deliver(**tables)
        assert job.catch_up(inbox.ensembles, inbox.stats).count() == expected_days


def test_daily_stats_match_batch_result_after_restart(spark, inbox):
    rows = awkward.tables()["stats"]
    inbox.deliver(stats=rows[5:])
    with stopped_at_commit(1, "days"):
        DailyStats(spark, inbox.job_folder).catch_up(inbox.stats)
    inbox.deliver(stats=rows[:5])
    daily_df = DailyStats(spark, inbox.job_folder).catch_up(inbox.stats)
    assert_same_rows(
        daily_df, daily.compute_daily_stats(make_dataframe(spark, "stats", rows))
    )


def test_single_reach_update_rewrites_one_bucket_without_stale_rows(spark, inbox):
    stations = make_inputs(
        spark, registry=[(f"S{reach}", reach) for reach in range(20)]
    ).stations
    job = LatestOutlook(stations, inbox.job_folder)
    daily_job = DailyStats(spark, inbox.job_folder)
    tables = (daily_job.steps, daily_job.output, job.output)
    file_snapshots = []
    for rows in (
        [stat(0, 1.0, reach) for reach in range(20)],
        [stat(0, 2.0, 7, load=10)],
    ):
        inbox.deliver(stats=rows)
        job.catch_up(inbox.stats)
        file_snapshots.append([set(table.read().inputFiles()) for table in tables])
    assert [(len(old), len(old & new)) for old, new in zip(*file_snapshots)] == [
        (4, 3)
    ] * 3
    assert [table.read().count() for table in tables] == [20] * 3
    assert collect_sorted_rows(
        job.output.read().filter("flow_mean > 86400"), "station_id"
    ) == [("S7",)]


def test_outlook_uses_latest_issue_with_valid_days(spark, inbox):
    stations = make_inputs(spark, registry=[("A", 1), ("B", 2)]).stations
    older, newer = ISSUE_DATE - DAY, ISSUE_DATE + DAY
    deliveries = [
        (
            [stat(0, 1.0), stat(48, 1.0), stat(0, 7.0, reach=2)],
            [(ISSUE_DATE, 1), (ISSUE_DATE, 1)],
        ),
        ([stat(0, 2.0, issue=newer)], [(newer, 2)]),
        (
            [stat(0, 9.0, issue=older, load=99), stat(0, 3.0, issue=newer, load=10)],
            [(newer, 3)],
        ),
        ([stat(0, NAN, issue=newer, load=11)], [(ISSUE_DATE, 1), (ISSUE_DATE, 1)]),
    ]
    for rows, expected in deliveries:
        inbox.deliver(stats=rows)
        outlook = LatestOutlook(stations, inbox.job_folder).catch_up(inbox.stats)
        assert collect_sorted_rows(
            outlook, "station_id", "issue_date", "flow_mean"
        ) == [
            *(("A", issue, 86400 * flow) for issue, flow in expected),
            ("B", ISSUE_DATE, 86400 * 7),
        ]


def test_alert_is_raised_once_and_withdrawn_by_revision(spark, inbox):
    job = HighFlowAlerts(
        spark.sql("SELECT 1L AS reach_id, 5D AS level_cms"), inbox.job_folder
    )
    deliveries = [
        ([stat(0, 5.0), stat(3, NAN), stat(0, 99.0, reach=2)], []),
        ([stat(3, 6.0, load=12), stat(6, 8.0, load=12)], [(at(12), at(3), 8, False)]),
        ([stat(3, 1.0, load=13), stat(6, None, load=13)], [(at(12), at(3), 8, True)]),
        ([stat(6, 7.0, load=10)], [(at(10), at(6), 7, True)]),
    ]
    for rows, expected_alerts in deliveries:
        inbox.deliver(stats=rows)
        assert [
            row[3:] for row in collect_sorted_rows(job.catch_up(inbox.stats))
        ] == expected_alerts


def test_readiness_requires_both_products_and_uses_earliest_load_times(spark, inbox):
    job = IssueReadiness(spark, inbox.job_folder)
    deliveries = [
        ({"ensembles": [make_ensemble_row(0, None)]}, (None, "waiting")),
        ({"stats": [stat(0, 1.0, load=24)]}, (at(24), "late")),
        ({"stats": [stat(0, 1.0, load=23)]}, (at(23), "on_time")),
    ]
    for tables, expected_state in deliveries:
        inbox.deliver(**tables)
        assert collect_sorted_rows(
            job.catch_up(inbox.ensembles, inbox.stats), "ready_at", "status"
        ) == [expected_state]


def test_load_monitor_counts_replayed_batch_once(spark, inbox):
    inbox.deliver(
        ensembles=[
            make_ensemble_row(0, [1.0]),
            make_ensemble_row(0, [1.0]),
            make_ensemble_row(0, [], load=24),
        ]
    )
    with stopped_at_commit(1, "hours"):
        LoadMonitor(spark, inbox.job_folder).catch_up(inbox.ensembles)
    inbox.deliver(
        ensembles=[
            make_ensemble_row(3, [None]),
            make_ensemble_row(0, [1.0], reach=2, load=9.99),
        ]
    )
    hourly_df = LoadMonitor(spark, inbox.job_folder).catch_up(inbox.ensembles)
    assert collect_sorted_rows(hourly_df.drop("load_date")) == [
        (at(9), 4, 1, 2, 0, 2),
        (at(24), 1, 1, 1, 1, 1),
    ]


def test_progress_is_keyed_by_query_id(spark, inbox):
    inbox.deliver(stats=[stat(0, 1.0)])
    job = DailyStats(spark, inbox.job_folder)
    query = job.start(inbox.stats)
    query.awaitTermination()
    assert job.steps.progress == {query.id: 0}
