"""Tests for stored tables, file I/O and the CSV readers."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from freshet.sources.files import load_bodies, scan_files, write_files
from freshet.sources.history import read_history_folder, find_invalid_history_files
from freshet.sources.landing import read_landing_folder
from freshet.sources.locations import Location
from freshet.sources.stations import CSV_DIALECT, read_catalogue, read_registry
from freshet.sources.store import Buckets, StoredTable
from tests import awkward
from tests.compare import assert_same_rows
from tests.stops import stopped_at_commit
from tests.tables import make_dataframe, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "a table"), "value BIGINT, part INT", "part"
    )
    stored_table.replace(
        spark.sql("VALUES (10L, 1), (20L, 2), (30L, 3) AS t(value, part)")
    )
    return stored_table


def make_single_row_df(spark, value, partition):
    return spark.sql(f"SELECT {value}L AS value, {partition} AS part")


def test_replace_overwrites_or_clears_only_requested_partitions(spark, table):
    snapshot_df = table.read()
    table.replace(make_single_row_df(spark, 11, 1), [1, 2])
    assert collect_sorted_rows(table.read()) == [(11, 1), (30, 3)]
    assert collect_sorted_rows(table.read([2, 3, 4])) == [(30, 3)]
    assert collect_sorted_rows(snapshot_df) == [(10, 1), (20, 2), (30, 3)]
    assert [Path(folder).name for folder in table.superseded()] == ["part=1", "part=2"]


def test_interrupted_write_leaves_rows_and_progress_unchanged(spark, table):
    with stopped_at_commit(1):
        table.replace(make_single_row_df(spark, 11, 1), progress={"done": True})
    assert collect_sorted_rows(table.read(), "value") == [(10,), (20,), (30,)]
    assert table.progress == {}
    assert len(table.superseded()) == 1


def test_commit_is_visible_to_other_table_instances(spark, table, tmp_path):
    other_instance = StoredTable(
        spark, str(tmp_path / "a table"), "value BIGINT, part INT", "part"
    )
    other_instance.append(make_single_row_df(spark, 12, 1), {"batch": 4})
    assert collect_sorted_rows(table.read([1])) == [(10, 1), (12, 1)]
    assert table.progress == {"batch": 4}


def test_table_opens_without_listing_commits(spark, table, tmp_path, monkeypatch):
    for batch in range(5):
        table.append(make_single_row_df(spark, 0, 1).limit(0), {"batch": batch})
    monkeypatch.delattr(Location, "names")
    reopened_table = StoredTable(
        spark, str(tmp_path / "a table"), "value BIGINT, part INT", "part"
    )
    assert reopened_table.progress == {"batch": 4}


def test_table_keeps_original_bucket_count(spark, tmp_path):
    def open_table(n_buckets):
        schema = "value BIGINT, part INT"
        buckets = Buckets("value", n_buckets)
        return StoredTable(spark, str(tmp_path), schema, "part", buckets)

    open_table(3).replace(
        spark.range(40).selectExpr("id AS value", "int(id % 2) AS part")
    )
    table = open_table(50)
    [partition] = table.partitions_of(make_single_row_df(spark, 7, 1))
    bucket_rows = collect_sorted_rows(table.read([partition]))
    assert (7, 1) in bucket_rows and table.read([1]).count() == 20 > len(bucket_rows)
    table.replace(make_single_row_df(spark, 7, 1), [partition])
    assert table.read().count() == 41 - len(bucket_rows)


def test_file_round_trip_preserves_paths_and_contents(spark, tmp_path):
    root = str(tmp_path / "out 50%")
    files = [(f"m/{station}.csv", f"{station}\r\né") for station in awkward.STATIONS]
    files += [
        ("empty.csv", ""),
        ("deep/er/empty.csv", ""),
        ("plain.gz", "not compressed"),
    ]
    listing_df = write_files(make_dataframe(spark, "archive", files), root)
    assert collect_sorted_rows(load_bodies(listing_df, root)) == sorted(files)
    assert collect_sorted_rows(scan_files(spark, root)) == sorted(files)


def test_scan_skips_only_internal_job_files(spark, tmp_path):
    data_files = [
        ("_old/A.csv", "a"),
        (".hidden/_x/B.csv", "b"),
        ("m/_rejects/C.csv", "c"),
    ]
    internal_files = [
        ("_rejects/D.csv", "d"),
        ("_withdrawn/1/m/E.csv", "e"),
        ("m/.F.csv.crc", "f"),
    ]
    write_files(
        make_dataframe(spark, "archive", data_files + internal_files), str(tmp_path)
    )
    assert collect_sorted_rows(scan_files(spark, str(tmp_path))) == sorted(data_files)


def test_task_retry_does_not_duplicate_files(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    files_df = spark.range(40, numPartitions=2).selectExpr(
        "id || '.csv' AS file_path", "repeat(string(id), 50000) AS body"
    )
    listing_df = write_files(
        files_df.mapInArrow(fail_first_attempt, files_df.schema), str(tmp_path)
    )
    assert_same_rows(load_bodies(listing_df, str(tmp_path)), files_df)
    assert len(list(tmp_path.glob("*.csv"))) == 40


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="leads out of the output folder"):
        write_files(
            make_dataframe(spark, "archive", [("../escaped.csv", "x")]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "escaped.csv").exists()


def test_catalogue_round_trips_through_csv(spark, tmp_path):
    catalogue_df = make_dataframe(spark, "catalogue", awkward.tables()["catalogue"])
    catalogue_df.write.options(**CSV_DIALECT).csv(str(tmp_path / "catalogue"))
    assert_same_rows(read_catalogue(spark, str(tmp_path / "catalogue")), catalogue_df)


def test_catalogue_reader_supports_custom_encoding_and_crlf(spark, tmp_path):
    header = "src_order,station_id,category,latitude,longitude,data_type,remarks"
    (tmp_path / "c.csv").write_bytes(
        f'{header}\r\n1,É ,SW,1.5,,FLOW,"a,b"\r\n'.encode("latin-1")
    )
    rows = collect_sorted_rows(read_catalogue(spark, str(tmp_path), "ISO-8859-1"))
    assert rows == [(1, "É ", "SW", 1.5, None, "FLOW", "a,b")]


def test_registry_reader_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "registry.csv").write_text("reach_id,station_id\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_registry(spark, str(tmp_path)).collect()


def test_history_reader_preserves_file_names_and_defaults_load_time_to_mtime(
    spark, tmp_path
):
    valid_names = [f"{station}_FLOW_cmd.csv" for station in awkward.STATIONS]
    for name in [
        *valid_names,
        "A_FLOW_cfs.csv",
        "A_flow_cmd.csv",
        "_A_FLOW_cmd.csv.bak",
    ]:
        (tmp_path / name).write_text("date,flow\n2024-02-29,1.5\nnot a day,2\n")
        os.utime(tmp_path / name, (0, 86400))
    expected = [
        (name, dt.date(2024, 2, 29), 1.5, dt.datetime(1970, 1, 2))
        for name in valid_names
    ]
    assert collect_sorted_rows(read_history_folder(spark, str(tmp_path))) == sorted(
        expected
    )


def test_history_columns_are_resolved_by_name_and_invalid_files_are_reported(
    spark, tmp_path
):
    # Synthetic files; the last four are intentionally invalid.
    bodies = {
        "staged": "date,stage_ft,flow_cmd\n2024-02-29,14.2,5\n",
        "indexed": ",date,flow\r\n0,2024-02-29,5\r\n",
        "swapped": "\ufeffFLOW_cmd, flow_date\n5, 2024-02-29\n",
        "quoted": '"","note","date","S1_FLOW_cmd"\n"1","high, ""very""","2024-02-29",5\n',
        "bare": "2024-02-29,5\n",
        "empty": "",
        "feet": "date,flow_cfs\n2024-02-29,5\n",
        "twice": "date,flow,flow_cmd\n2024-02-29,4,5\n",
    }
    (tmp_path / "backup").mkdir()
    for name, body in [
        *bodies.items(),
        ("backup/staged", "date,flow\n2024-02-29,99\n"),
    ]:
        (tmp_path / f"{name}_FLOW_cmd.csv").write_text(body)
    readings_df = read_history_folder(spark, str(tmp_path)).drop("loaded_at")
    expected = [(dt.date(2024, 2, 29), 5)] * 4 + [(None, None)] * 4
    assert collect_sorted_rows(readings_df) == sorted(
        (f"{name}_FLOW_cmd.csv", *values) for name, values in zip(bodies, expected)
    )
    assert collect_sorted_rows(
        find_invalid_history_files(spark, str(tmp_path)), "file_path", "problem"
    ) == [
        ("bare_FLOW_cmd.csv", "no_date_column"),
        ("empty_FLOW_cmd.csv", "empty"),
        ("feet_FLOW_cmd.csv", "no_flow_column"),
        ("twice_FLOW_cmd.csv", "ambiguous_columns"),
    ]


def test_landing_reader_includes_empty_responses_and_skips_partial_files(
    spark, tmp_path
):
    folder = tmp_path / "stats" / "2024-03-10"
    folder.mkdir(parents=True)
    (folder / "71_2024-03-10T023000.25_4.csv").write_text("")
    (folder / "71_2024-03-10T090000_5.csv.partial").write_text("datetime")
    assert collect_sorted_rows(read_landing_folder(spark, str(tmp_path))) == [
        (
            4,
            71,
            dt.date(2024, 3, 10),
            "stats",
            "",
            dt.datetime(2024, 3, 10, 2, 30, 0, 250000),
        )
    ]
