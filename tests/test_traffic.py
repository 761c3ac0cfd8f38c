"""Tests for the boundary jobs' shuffle volume and data transfer to and from Python workers."""

import uuid
from contextlib import contextmanager

import pyarrow as pa
import pytest

from freshet import schemas
from freshet.operators import boundary, series
from freshet.plans import backfill
from freshet.plans.boundaries import Boundaries
from freshet.plans.delivery import Delivery
from freshet.sources.files import load_bodies, write_files
from freshet.sources.store import Buckets, StoredTable
from freshet.streaming import job
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    stat,
    make_ensemble_row,
)

N_STEPS = 16_000
FLOW_BYTES = N_STEPS * schemas.N_MEMBERS * 8


@contextmanager
def shuffled_bytes(spark):
    """Yield a list, filled on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_sizes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_sizes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job_info in jobs for stage_id in job_info.stageIds}:
        if tracker.getStageInfo(stage_id):
            shuffle_sizes.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )


def generate_forecasts(spark, number="id", load="0"):
    """Generate ensembles and stats with 80 timesteps per forecast and incompressible flows."""
    midnight_expr = f"TIMESTAMP_NTZ '{ISSUE_DATE} 00:00:00'"
    flow_expr = f"pmod(xxhash64({number}, {load}, n), {2**53}) / 1e12"
    ensembles = spark.range(N_STEPS, numPartitions=4).selectExpr(
        f"bigint({number} div 80) AS reach_id",
        f"DATE '{ISSUE_DATE}' AS issue_date",
        f"{midnight_expr} + make_dt_interval(0, int({number} % 80) * 3) AS ts",
        f"transform(sequence(1, {schemas.N_MEMBERS}), n -> {flow_expr}) AS flows",
        f"{midnight_expr} + make_dt_interval(0, 0, int({load})) AS loaded_at",
    )
    stat_exprs = (f"1D AS {name}" for name in schemas.RAW_STATISTICS)
    return ensembles, ensembles.selectExpr(*schemas.STEP_KEY, *stat_exprs, "loaded_at")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), schemas.ENSEMBLES, "issue_date", Buckets("reach_id")
    )


def test_merge_shuffles_flows_once(spark, table):
    with shuffled_bytes(spark) as shuffle_sizes:
        job.Batch("query", 0).merge_steps(table, generate_forecasts(spark)[0])
    assert table.read().count() == N_STEPS
    assert 0.8 * FLOW_BYTES < sum(shuffle_sizes) < 1.3 * FLOW_BYTES


def test_merge_deduplicates_skewed_timestep_before_shuffle(spark, table, monkeypatch):
    monkeypatch.setattr(job, "_MAX_LOADS_PER_STEP", N_STEPS // 2)
    skewed_df, _ = generate_forecasts(spark, number="0", load="id")
    with shuffled_bytes(spark) as shuffle_sizes:
        job.Batch("query", 0).merge_steps(table, skewed_df)
    assert table.read().collect() == skewed_df.tail(1)
    assert sum(shuffle_sizes) < FLOW_BYTES / 100


def test_pairing_shuffles_flows_once(spark):
    with shuffled_bytes(spark) as shuffle_sizes:
        days = boundary.with_reject_reason(
            boundary.pair_timesteps(*generate_forecasts(spark))
        ).toArrow()
    assert days.num_rows == days["reason"].null_count == N_STEPS / 8
    assert 0.8 * FLOW_BYTES < sum(shuffle_sizes) < 1.3 * FLOW_BYTES


@pytest.mark.parametrize("load", ["id div 8", "0"], ids=["revisions", "copies"])
def test_pairing_deduplicates_forecast_before_shuffle(spark, load):
    ensembles, stats = generate_forecasts(spark, "(id % 8)", load)
    with shuffled_bytes(spark) as shuffle_sizes:
        [day] = boundary.pair_timesteps(ensembles, stats).collect()
    assert day.members == [row.flows for row in ensembles.tail(8)]
    assert sum(shuffle_sizes) < FLOW_BYTES / 100


@pytest.mark.parametrize(("crowded_from", "broadcast"), [(100, 100), (1, 100), (1, 1)])
def test_pairing_keeps_latest_load_regardless_of_dedup_thresholds(
    spark, monkeypatch, crowded_from, broadcast
):
    monkeypatch.setattr(series, "_LOADS_PER_FORECAST", crowded_from)
    monkeypatch.setattr(series, "MAX_BROADCAST_ROWS", broadcast)
    steps = [
        make_ensemble_row(0, [9.0]),
        make_ensemble_row(0, [2.0], load=10),
        make_ensemble_row(3, [1.0]),
        make_ensemble_row(3, [NAN], load=10),
    ]
    steps += [
        make_ensemble_row(6, [3.0]),
        make_ensemble_row(6, [3.0]),
        make_ensemble_row(48, [7.0]),
        make_ensemble_row(0, None, reach=2),
    ]
    stats = [stat(0, 5.0, load=11), stat(0, 6.0), stat(24, 4.0), stat(24, None, load=8)]
    paired_df = boundary.pair_timesteps(
        make_dataframe(spark, "ensembles", steps), make_dataframe(spark, "stats", stats)
    )
    assert collect_sorted_rows(paired_df) == [
        (1, ISSUE_DATE, ISSUE_DATE, [[2.0], [3.0]], [[5.0] * 5]),
        (1, ISSUE_DATE, ISSUE_DATE + DAY, [], [[4.0] * 5]),
        (1, ISSUE_DATE, ISSUE_DATE + 2 * DAY, [[7.0]], []),
    ]


def test_bias_corrected_days_are_written_without_reshuffling(spark, tmp_path):
    ensembles, stats = generate_forecasts(spark)
    inputs = make_inputs(spark, registry=[(f"S{n}", n % 10) for n in range(300)])
    inputs = inputs.replacing(ensembles=ensembles, stats=stats)
    curves = inputs.stations.selectExpr(
        "station_id",
        "explode(sequence(1, 12)) AS cal_month",
        "array(0D, 1D) AS sim",
        "array(0D, 1 + abs(hash(station_id)) / 1e9) AS obs",
    )
    boundaries = Boundaries(inputs, [ISSUE_DATE], curves)
    store = backfill.BoundaryStore(spark, str(tmp_path))
    with shuffled_bytes(spark) as shuffle_sizes:
        store.replace(boundaries)
    assert store.boundary.read().filter("bias_corrected").count() == 3000
    assert sum(shuffle_sizes) < 3000 * schemas.N_MEMBERS * 8 / 2


def test_backfill_of_many_issue_dates_writes_one_file_per_date(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(backfill, "_FILES_PER_TASK", 1)
    keys = [
        (reach, issue)
        for reach in range(20)
        for issue in (ISSUE_DATE, ISSUE_DATE + DAY)
    ]
    inputs = make_inputs(
        spark,
        registry=[(f"S{reach}", reach) for reach in range(20)],
        ensembles=[make_ensemble_row(0, [1.0], *key) for key in keys],
        stats=[stat(0, 1.0, *key) for key in keys],
    )
    stored_df = backfill.backfill(inputs, str(tmp_path)).boundary.read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (40, 2)


def test_manifest_summarizes_files_in_read_tasks(spark, tmp_path, capsys):
    # Synthetic file bodies covering a missing value, a blank line, and both LF and CRLF endings.
    header = "date,m1,m2,max,p75,avg,p25,min"
    bodies = [
        (
            "A",
            f"{header}\n{ISSUE_DATE},1.5,2.0E7,9,9,9,9,9\r\n\n{ISSUE_DATE + DAY},0.25,,9,9,9,9,9\n",
        ),
        ("B", f"{header}\n"),
        ("C", f"{header.replace('m2,', '')}\n{ISSUE_DATE},Infinity,NaN,9,9,9,9\n"),
    ]
    files = make_dataframe(spark, "archive", bodies).coalesce(1)
    files = files.selectExpr(
        "*", "file_path AS station_id", f"DATE '{ISSUE_DATE}' AS issue_date"
    )
    written_df = write_files(files, str(tmp_path))
    manifest = Delivery(
        str(tmp_path), written_df, written_df.limit(0), written_df.limit(0)
    ).manifest()
    assert collect_sorted_rows(manifest.drop("file_path", "issue_date")) == [
        ("A", header, 2, ISSUE_DATE, ISSUE_DATE + DAY, 20_000_001.75, 2),
        ("B", header, 0, None, None, 0, 2),
        ("C", header.replace("m2,", ""), 1, ISSUE_DATE, ISSUE_DATE, float("inf"), 1),
    ]
    manifest.explain()
    assert "body#" not in capsys.readouterr().out


def test_bodies_are_written_and_read_in_small_batches(spark, monkeypatch, tmp_path):
    def add_batch_bytes(batches):
        for batch in batches:
            yield batch.append_column(
                "batch_bytes", pa.array([batch.nbytes] * batch.num_rows)
            )

    def get_max_batch_bytes(df):
        return df.selectExpr("max(batch_bytes)").first()[0]

    files = spark.range(200, numPartitions=1).selectExpr(
        "id || '.csv' AS file_path", "repeat(string(id % 10), 100000) AS body"
    )
    output_schema = "file_path STRING, body STRING, batch_bytes BIGINT"
    files = files.mapInArrow(add_batch_bytes, output_schema)
    assert get_max_batch_bytes(write_files(files, str(tmp_path))) < 3_000_000
    assert [path.stat().st_size for path in tmp_path.glob("*.csv")] == [100_000] * 200
    assert get_max_batch_bytes(files) > 20_000_000

    paths_df = files.select("file_path")
    path_batches = paths_df.toArrow().to_batches()
    monkeypatch.setattr(
        type(paths_df), "mapInArrow", lambda _, read, schema: list(read(path_batches))
    )
    loaded_batches = load_bodies(paths_df, str(tmp_path))
    assert max(batch.nbytes for batch in loaded_batches) < 3_000_000
    assert pa.Table.from_batches(loaded_batches).to_pylist() == [
        {"file_path": f"{n}.csv", "body": str(n % 10) * 100_000} for n in range(200)
    ]
