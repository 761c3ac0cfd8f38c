"""Test the output files of the daily run and the monthly archive."""

import datetime as dt

import pytest

from freshet.functions.dates import parse_issue_date
from freshet.plans import backfill, delivery
from freshet.sources.files import scan_files
from tests.tables import (
    DAY,
    ISSUE_DATE,
    NAN,
    make_dataframe,
    make_inputs,
    collect_sorted_rows,
    make_history_rows,
    stat,
    make_ensemble_row,
)

STATISTIC_HEADERS = (
    "flow_max_m^3/d,flow_75%_m^3/d,flow_avg_m^3/d,flow_25%_m^3/d,flow_min_m^3/d"
)


def network(spark, flow=1.0, issue_dates=(ISSUE_DATE,), **tables):
    return make_inputs(
        spark,
        registry=[("A 1+.", 1), ("B", 1), ("DRY", 2)],
        ensembles=[
            make_ensemble_row(h, [flow] * 11, issue=issue_date)
            for h in (24, 0, 3)
            for issue_date in issue_dates
        ],
        stats=[
            stat(h, flow, issue=issue_date)
            for h in (0, 3, 24)
            for issue_date in issue_dates
        ],
        **tables,
    )


def read_csv_bytes(directory):
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*.csv")
    }


def test_daily_run_writes_expected_format_and_reports_rejects(spark, tmp_path):
    stations = ["A 1+.", "DRY", "NOWHERE"]
    result = delivery.run_daily(network(spark), str(tmp_path), stations, "20241027")

    member_headers = ",".join(
        f"ensemble_{n:02d}_m^3/d" for n in (1, 10, 11, *range(2, 10))
    )
    daily_values = ",".join(["86400.0"] * 13)
    assert read_csv_bytes(tmp_path) == {
        "A 1+._FLOW_cmd_forecast_20241027.csv": (
            f"date,{member_headers},{STATISTIC_HEADERS}\n"
            f"2024-10-27,{daily_values},172800.0,86400.0,86400.0\n"
            f"2024-10-28,{daily_values},86400.0,86400.0,86400.0\n"
        ).encode()
    }
    assert not list(tmp_path.glob("*.part"))
    assert collect_sorted_rows(result.rejects, "station_id", "reason") == [
        ("DRY", "no_forecast"),
        ("NOWHERE", "no_location"),
    ]


def test_rerun_overwrites_files_without_losing_precision(spark, tmp_path):
    for flow in (1.0, 1.2345678901234567e-37):
        result = delivery.run_daily(
            network(spark, flow), str(tmp_path), issue_date=ISSUE_DATE
        )
    assert len(read_csv_bytes(tmp_path)) == 2
    assert set(
        collect_sorted_rows(result.read_back(), "ensemble_11", "ensemble_12")
    ) == {(86400 * flow, None)}
    assert result.rejects.count() == 1


def test_invalid_ids_and_write_failures_do_not_block_other_stations(spark, tmp_path):
    invalid_ids = ["../up", "A/B", "A\0", "é" * 101]
    valid_ids = ["A%2FB", "x" * 200]
    registry_df = make_dataframe(
        spark,
        "registry",
        [(station, 1) for station in [*invalid_ids, *valid_ids, "BLOCKED"]],
    )
    (tmp_path / "BLOCKED_FLOW_cmd_model_20241027.csv").mkdir()
    inputs = network(spark).replacing(registry=registry_df)
    result = delivery.run_daily(
        inputs, str(tmp_path), issue_date=ISSUE_DATE, tag="model"
    )
    file_names = sorted(path.name for path in tmp_path.iterdir() if path.is_file())
    assert file_names == [
        f"{station}_FLOW_cmd_model_20241027.csv" for station in valid_ids
    ]
    expected_reasons = dict.fromkeys(invalid_ids, "bad_id") | {
        "BLOCKED": "write_failed"
    }
    assert collect_sorted_rows(result.rejects, "station_id", "reason") == sorted(
        expected_reasons.items()
    )


def test_rerun_withdraws_only_newly_rejected_forecast_file(spark, tmp_path):
    def run_archive(station_b_flow, *issue_dates):
        forecast_keys = [
            (reach, issue_date) for reach in (1, 2) for issue_date in issue_dates
        ]
        inputs = make_inputs(
            spark,
            registry=[("A", 1), ("B", 2), ("DRY", 3)],
            ensembles=[
                make_ensemble_row(0, [station_b_flow if key[0] == 2 else 1.0], *key)
                for key in forecast_keys
            ],
            stats=[stat(0, 1.0, *key) for key in forecast_keys],
        )
        return delivery.archive_daily_run(
            inputs, str(tmp_path), issue_dates=issue_dates
        )

    def read_published_files():
        return dict(collect_sorted_rows(scan_files(spark, str(tmp_path))))

    run_archive(1.0, ISSUE_DATE, ISSUE_DATE + DAY)
    files_before = read_published_files()
    outcomes = collect_sorted_rows(
        run_archive(NAN, ISSUE_DATE).outcomes(),
        "station_id",
        "outcome",
        "reason",
        "n_members",
    )
    assert outcomes == [
        ("A", "replaced", None, 1),
        ("B", "withdrawn", "no_forecast", None),
        ("DRY", "skipped", "no_forecast", None),
    ]
    stale_content = files_before.pop(
        "forecasted_boundary_10_2024/B_FLOW_cmd_forecast_20241027.csv"
    )
    assert read_published_files() == files_before
    assert list(read_csv_bytes(tmp_path / "_withdrawn").values()) == [
        stale_content.encode()
    ]
    report_df = spark.read.csv(f"{max((tmp_path / '_reports').iterdir())}", header=True)
    assert collect_sorted_rows(report_df, "station_id", "reason") == [
        ("B", "no_forecast"),
        ("DRY", "no_forecast"),
    ]


def test_extra_ensemble_members_are_written_to_files_and_table(spark, tmp_path):
    ensembles = [make_ensemble_row(0, [float(member) for member in range(1, 55)])]
    inputs = make_inputs(
        spark, registry=[("A", 1)], ensembles=ensembles, stats=[stat(0, 1.0)]
    )
    delivery.publish_archive(inputs, str(tmp_path / "published"))
    [content] = read_csv_bytes(tmp_path / "published").values()
    header, values = (line.split(",")[1:-5] for line in content.decode().splitlines())
    members = sorted({*range(1, 55)} - {52}, key=str)
    assert header == [f"ensemble_{member:02d}_m^3/d" for member in members]
    assert list(map(float, values)) == [86400 * member for member in members]
    boundary_df = backfill.backfill(inputs, str(tmp_path / "table")).boundary.read()
    delivery.export_table(boundary_df, str(tmp_path / "exported"))
    assert read_csv_bytes(tmp_path / "exported") == read_csv_bytes(
        tmp_path / "published"
    )


def test_cache_uses_latest_simulation_revision(spark, tmp_path):
    october_start = dt.date(2023, 10, 1)
    flows = list(range(31))
    inputs = network(
        spark,
        observed=make_history_rows(
            "B_FLOW_cmd.csv", october_start, [6 * 86400 * flow for flow in flows]
        ),
        simulated=make_history_rows(1, october_start, flows)
        + make_history_rows(1, october_start, [2 * n for n in flows], load=5),
    )
    result = delivery.run_daily(
        inputs,
        f"{tmp_path}/out",
        ["B"],
        ISSUE_DATE,
        bias_corrected=True,
        cache_dir=f"{tmp_path}/cache",
    )
    assert (
        collect_sorted_rows(result.read_back(), "ensemble_01")
        == [(pytest.approx(3 * 86400),)] * 2
    )


def test_bias_correction_reads_history_dir_and_populates_cache(spark, tmp_path):
    october_start = dt.date(2023, 10, 1)
    (tmp_path / "history").mkdir()
    readings = "".join(
        f"{october_start + n * DAY},{3 * 86400 * n}\n" for n in range(31)
    )
    (tmp_path / "history" / "A 1+._FLOW_cmd.csv").write_text("date,flow\n" + readings)
    result = delivery.run_daily(
        network(spark, simulated=make_history_rows(1, october_start, list(range(31)))),
        str(tmp_path / "out"),
        issue_date=ISSUE_DATE,
        bias_corrected="Yes",
        history_dir=str(tmp_path / "history"),
        cache_dir=str(tmp_path / "cache"),
    )
    first_day_df = result.read_back().filter("flow_date = issue_date")
    assert collect_sorted_rows(
        first_day_df, "station_id", "ensemble_01", "flow_avg", "bias_corrected"
    ) == [
        ("A 1+.", pytest.approx(3 * 86400), pytest.approx(6 * 86400), True),
        ("B", 86400, 2 * 86400, False),
    ]
    assert list((tmp_path / "cache").rglob("*.parquet"))


@pytest.mark.parametrize("switch", [True, "true", "TRUE", "Yes", "y", "1"])
def test_parse_bool_returns_true(switch):
    assert delivery.parse_bool(switch)


@pytest.mark.parametrize("switch", [False, "false", "no", "on", "0", ""])
def test_parse_bool_returns_false(switch):
    assert not delivery.parse_bool(switch)


def test_issue_date_defaults_to_today_in_utc():
    before = dt.datetime.now(dt.UTC).date()
    assert before <= parse_issue_date(None) <= dt.datetime.now(dt.UTC).date()


def test_publish_preserves_files_for_other_issue_dates(spark, tmp_path):
    issue_dates = [ISSUE_DATE, ISSUE_DATE + DAY, ISSUE_DATE + 5 * DAY]
    delivery.publish_archive(
        network(spark, 1.0, issue_dates), str(tmp_path), issue_dates[:1]
    )
    files_before = read_csv_bytes(tmp_path)
    result = delivery.publish_archive(
        network(spark, 2.0, issue_dates), str(tmp_path), issue_dates[1:]
    )

    assert files_before.items() < read_csv_bytes(tmp_path).items()
    assert collect_sorted_rows(
        result.manifest().filter("station_id = 'B'"), "file_path", "member_total"
    ) == [
        ("forecasted_boundary_10_2024/B_FLOW_cmd_forecast_20241028.csv", 22 * 172800),
        ("forecasted_boundary_11_2024/B_FLOW_cmd_forecast_20241101.csv", 22 * 172800),
    ]
