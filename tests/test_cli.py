"""Test the CLI end to end, from landing zone responses to output files and tables."""

import datetime as dt

import pytest

from freshet.cli import main
from freshet.functions.dates import parse_issue_date
from freshet.plans.backfill import BoundaryStore
from tests.compare import get_data_folder
from tests.tables import (
    DAY,
    make_dataframe,
    collect_sorted_rows,
    make_history_rows,
    stat,
    make_ensemble_row,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

REACH = 13082767
FILE_NAME = "S77_S_FLOW_cmd_forecast_20241027.csv"


@pytest.fixture
def landing(tmp_path):
    """Write synthetic responses to a landing zone. The higher file ID breaks load time ties."""
    stats_header = ",".join(
        f"flow_{name}_m^3/s" for name in ("max", "75%", "avg", "25%", "min")
    )
    for product, file_id, header, values in [
        ("ensembles", 1, "ensemble_01_m^3/s", "9"),
        ("ensembles", 2, "ensemble_01_m^3/s", "1"),
        ("stats", 3, stats_header, "1,1,1,1,1"),
    ]:
        partition_dir = tmp_path / "landing" / product / "2024-10-27"
        partition_dir.mkdir(parents=True, exist_ok=True)
        content = f"datetime,{header}\n2024-10-27 00:00:00+00:00,{values}\n"
        (partition_dir / f"{REACH}_2024-10-27T090000_{file_id}.csv").write_text(content)
    return str(tmp_path / "landing")


def test_ingested_and_direct_delivery_write_identical_files(landing, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    main(["ingest", landing, raw_dir])
    main(["daily", raw_dir, str(tmp_path / "daily"), "--issue-date", "20241027"])
    assert "rejected with no_forecast: 28" in capsys.readouterr().out
    main(
        [
            "deliver-landed",
            raw_dir,
            landing,
            str(tmp_path / "direct"),
            "--issue-dates",
            "20241027",
        ]
    )

    content = (tmp_path / "daily" / FILE_NAME).read_text()
    assert content.splitlines()[1] == "2024-10-27" + ",86400.0" * 6
    assert (tmp_path / "direct" / FILE_NAME).read_text() == content


def test_follow_processes_available_data_and_exits(spark, tmp_path):
    make_dataframe(
        spark, "ensembles", [make_ensemble_row(0, [1.0], REACH)]
    ).write.parquet(f"{tmp_path}/in/ensembles")
    make_dataframe(spark, "stats", [stat(0, 1.0, REACH)]).write.parquet(
        f"{tmp_path}/in/stats"
    )
    main(["follow", str(tmp_path), f"{tmp_path}/in", f"{tmp_path}/out"])
    boundary_df = BoundaryStore(spark, f"{tmp_path}/out").boundary.read()
    assert collect_sorted_rows(boundary_df, "station_id") == [("S77_S",)]


def test_publish_applies_curves_from_monthly_job(tmp_path):
    input_dir = get_data_folder("sf0.001")
    main(["monthly", input_dir, str(tmp_path)])
    outputs = []
    for name, correction_args in [
        ("plain", []),
        ("corrected", ["--curves", f"{tmp_path}/curves"]),
    ]:
        main(
            [
                "publish",
                input_dir,
                str(tmp_path / name),
                "--issue-dates",
                "20240229",
                *correction_args,
            ]
        )
        outputs.append(
            {path.name: path.read_text() for path in (tmp_path / name).glob("*/*.csv")}
        )
    assert outputs[0].keys() == outputs[1].keys() and outputs[0] != outputs[1]


def test_stored_curves_from_gauge_files_match_direct_bias_correction(tmp_path, capsys):
    october_start = dt.date(2023, 10, 1)
    rows_by_table = {
        "registry": [("A", 1)],
        "requested": [("A",)],
        "ensembles": [make_ensemble_row(0, [1.0])],
        "stats": [stat(0, 1.0)],
        "simulated": make_history_rows(1, october_start, list(range(31))),
    }
    input_dir = write_tables(tmp_path / "tables", rows_by_table)
    history_args = ["--history-dir", str(tmp_path)]
    readings = "".join(
        f"{3 * 86400 * n},{october_start + n * DAY}\n" for n in range(31)
    )
    (tmp_path / "A_FLOW_cmd.csv").write_text("flow,date\n" + readings)
    (tmp_path / "B_FLOW_cmd.csv").write_text(readings)
    main(["monthly", input_dir, f"{tmp_path}/kept", *history_args])
    assert "'B_FLOW_cmd.csv': no_date_column" in capsys.readouterr().out

    outputs = []
    for correction_args in (
        ["--curves", f"{tmp_path}/kept/curves"],
        ["--bias-corrected", "y", *history_args],
    ):
        main(
            [
                "daily",
                input_dir,
                f"{tmp_path}/out",
                "--issue-date",
                "20241027",
                *correction_args,
            ]
        )
        outputs.append(
            (tmp_path / "out" / "A_FLOW_cmd_forecast_20241027.csv").read_text()
        )
    assert outputs[0] == outputs[1]
    assert float(outputs[0].split(",")[-1]) == pytest.approx(3 * 86400)


def test_publishes_and_audits_todays_forecast_using_csv_station_tables(
    spark, tmp_path, capsys
):
    today = parse_issue_date(None)
    issue_dates = [today - DAY, today, today + DAY]
    rows_by_table = {
        "reaches": [(1, 27.0, -81.0)],
        "ensembles": [
            make_ensemble_row(0, [1.0], issue=issue_date) for issue_date in issue_dates
        ],
        "stats": [stat(0, 1.0, issue=issue_date) for issue_date in issue_dates],
    }
    (tmp_path / "registry.csv").write_text("station_id,reach_id\nLISTED,1\n")
    (tmp_path / "catalogue.csv").write_text(
        "src_order,station_id,category,latitude,longitude,data_type,remarks\n"
        "1,NEAR,SW,27.01,-81,FLOW,\n"
    )
    table_args = [
        f"--{name}={tmp_path}/{name}.csv" for name in ("registry", "catalogue")
    ]
    archive_dir = tmp_path / "archive"
    station_args = ["--stations", "LISTED", "NEAR", "LOST"]
    main(
        [
            "publish",
            write_tables(tmp_path / "tables", rows_by_table),
            str(archive_dir),
            *table_args,
            *station_args,
        ]
    )
    assert "'LOST': no_location" in capsys.readouterr().out
    assert sorted(
        str(path.relative_to(archive_dir)) for path in archive_dir.glob("*/*.csv")
    ) == [
        f"forecasted_boundary_{today:%m_%Y}/{station}_FLOW_cmd_forecast_{today:%Y%m%d}.csv"
        for station in ("LISTED", "NEAR")
    ]
    [report_path] = archive_dir.glob("_reports/*/*.csv")
    assert report_path.read_text().splitlines()[1:] == [f"LOST,{today},,no_location"]

    main(["audit", str(archive_dir), f"{tmp_path}/audit", table_args[0]])
    audit_df = spark.read.csv(f"{tmp_path}/audit/verdicts", header=True)
    assert collect_sorted_rows(audit_df, "verdict") == [("header",)] * 2


def test_backfill_export_and_query_write_tables(spark, tmp_path):
    input_dir = get_data_folder("sf0.001")
    options = ["--issue-dates", "2024-02-29", "--average", "mean"]
    main(["backfill", input_dir, f"{tmp_path}/table", *options])
    boundary_df = BoundaryStore(spark, f"{tmp_path}/table").boundary.read()
    assert (
        not boundary_df.isEmpty()
        and boundary_df.filter("flow_avg > flow_max * 1.000001").isEmpty()
    )
    main(["export", f"{tmp_path}/table", f"{tmp_path}/plain"])
    assert (
        spark.read.parquet(f"{tmp_path}/plain/boundary").count() == boundary_df.count()
    )
    assert "reason" in spark.read.csv(f"{tmp_path}/plain/rejects", header=True).columns
    main(["query", "daily.daily_flow_stats", input_dir, f"{tmp_path}/result"])
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
