"""Jobs that write named boundary CSV files: the daily run and the monthly archive."""

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from freshet import schemas
from freshet.functions import names
from freshet.functions.dates import parse_issue_date
from freshet.operators import boundary
from freshet.plans.boundaries import Boundaries
from freshet.plans.history import sync_simulation_cache
from freshet.plans.inputs import Inputs
from freshet.session import materialize
from freshet.sources.files import (
    REJECTS_FOLDER,
    REPORTS_FOLDER,
    filter_existing_files,
    load_bodies,
    summarize_files,
    withdraw_files,
    write_files,
)
from freshet.sources.history import read_history_folder
from freshet.sources.locations import Location
from freshet.sources.stations import CSV_DIALECT
from freshet.sources.store import StoredTable

# Strings that parse as true (case-insensitive).
TRUTHY_VALUES = ("true", "yes", "y", "1")

_KEY = schemas.STATION_FORECAST_KEY
_IS_FILENAME_SAFE = names.is_filename_safe("station_id")
_CONTENT_COLUMNS = ("n_members", "n_days", "member_total")


@dataclass(frozen=True)
class Delivery:
    """A job's result: one row per file written under ``folder``, and the rejected stations.

    ``earlier`` holds the stations and issue dates whose file existed before the job ran.
    """

    folder: str
    files: DataFrame
    rejects: DataFrame
    earlier: DataFrame

    def read_back(self) -> DataFrame:
        """Read the written files into a boundary table with the 51 standard members."""
        return boundary.from_csv(load_bodies(self.files, self.folder))

    def manifest(self) -> DataFrame:
        """Read the written files and return a summary of each."""
        return boundary.manifest(
            summarize_files(
                self.files,
                self.folder,
                boundary.summarize_csv,
                boundary.CSV_SUMMARY_SCHEMA,
            )
        )

    def outcomes(self) -> DataFrame:
        """Report each station's file as written, replaced, withdrawn or skipped, with its summary."""
        outcome_expr = """CASE WHEN reason IS NULL THEN if(existed, 'replaced', 'written')
                          ELSE if(existed, 'withdrawn', 'skipped') END AS outcome"""
        return materialize(
            self.manifest()
            .unionByName(self.rejects, allowMissingColumns=True)
            .join(self.earlier.selectExpr(*_KEY, "true AS existed"), _KEY, "left")
            .selectExpr(
                "issue_date",
                "station_id",
                outcome_expr,
                "reason",
                "file_path",
                *_CONTENT_COLUMNS,
            )
        )

    def export_rejects(self) -> str:
        """Write the rejected stations and their reasons as CSV, and return the new report folder."""
        report_dir = (
            f"{self.folder}/{REPORTS_FOLDER}/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}"
        )
        self.rejects.orderBy("issue_date", "station_id").write.options(
            **CSV_DIALECT
        ).csv(report_dir)
        return report_dir


def parse_bool(value: bool | str) -> bool:
    """Parse a boolean flag that may come from the command line or an environment variable."""
    return str(value).lower() in TRUTHY_VALUES


def run_daily(
    inputs: Inputs,
    output_dir: str,
    stations: Iterable[str] | None = None,
    issue_date: dt.date | str | None = None,
    bias_corrected: bool | str = False,
    history_dir: str | None = None,
    cache_dir: str | None = None,
    average: str = "sum",
    tag: str = names.DEFAULT_FILE_TAG,
    curves: DataFrame | None = None,
) -> Delivery:
    """Write one boundary CSV per station for one issue date, overwriting existing files.

    Args:
        inputs: The station, forecast and history tables.
        output_dir: The output folder. Rejected stations are stored in its ``_rejects`` table.
        stations: The station ids to process. Overrides the requested stations table.
        issue_date: The first forecast day. Defaults to today in UTC.
        bias_corrected: Whether to fit curves and correct the stations that have enough history.
        history_dir: A folder of gauge history files. Overrides the observed flows table.
        cache_dir: A simulation cache to update. It supplies the days that are no longer available
            from the source, and never overrides a newer load.
        average: ``"sum"`` for the conventional summed ``flow_avg``, or ``"mean"`` for the true mean.
        tag: The label before the date in the file names.
        curves: Stored bias curves to apply. If given, no history is read.
    """
    inputs = inputs.serving(stations)
    if curves is None and parse_bool(bias_corrected):
        if history_dir is not None:
            inputs = inputs.replacing(
                observed=read_history_folder(inputs.spark, history_dir)
            )
        if cache_dir is not None:
            simulated = inputs["simulated"]
            cached = sync_simulation_cache(simulated, cache_dir)
            cached = cached.withColumnRenamed("cached_at", "loaded_at")
            inputs = inputs.replacing(simulated=simulated.unionByName(cached))
        curves = inputs.curves
    boundaries = Boundaries(inputs, [parse_issue_date(issue_date)], curves, average)
    return deliver(boundaries, output_dir, monthly=False, tag=tag)


def archive_daily_run(
    inputs: Inputs,
    archive_dir: str,
    stations: Iterable[str] | None = None,
    issue_dates: Sequence[dt.date | str] | None = None,
    registry_csv: str | None = None,
    catalogue_csv: str | None = None,
) -> Delivery:
    """Archive the run for today or the given dates by month, and export its rejects as CSV.

    The station list, registry and catalogue default to those of ``inputs``.
    """
    dates = sorted(
        {*map(parse_issue_date, [None] if issue_dates is None else issue_dates)}
    )
    inputs = inputs.serving(stations, registry_csv, catalogue_csv)
    delivery = publish_archive(inputs, archive_dir, dates)
    delivery.export_rejects()
    return delivery


def publish_archive(
    inputs: Inputs,
    archive_dir: str,
    issue_dates: Sequence[dt.date] | None = None,
    curves: DataFrame | None = None,
    tag: str = names.DEFAULT_FILE_TAG,
    average: str = "sum",
) -> Delivery:
    """Write boundary CSVs to monthly folders for only the given issue dates (all by default)."""
    dates = inputs.issue_dates if issue_dates is None else issue_dates
    return deliver(
        Boundaries(inputs, dates, curves, average), archive_dir, monthly=True, tag=tag
    )


def export_table(
    boundary_df: DataFrame, archive_dir: str, tag: str = names.DEFAULT_FILE_TAG
) -> DataFrame:
    """Archive a stored boundary table's stations with filename-safe ids, and list the files."""
    daily_df = boundary.from_wide(boundary_df.filter(_IS_FILENAME_SAFE))
    bodies = boundary.to_csv(daily_df, _KEY)
    return write_files(bodies.selectExpr("*", _file_path_expr(True, tag)), archive_dir)


def deliver(
    boundaries: Boundaries,
    folder: str,
    monthly: bool,
    tag: str = names.DEFAULT_FILE_TAG,
) -> Delivery:
    """Write the boundaries as files, flat or in monthly folders, and store the rejects.

    In addition to the forecast reject reasons, a station is rejected with ``bad_id`` if its id is
    not filename-safe, and with ``write_failed`` if its file cannot be written. A rejected station's
    existing file for the same issue date is withdrawn, so that no water model reads stale data.
    """
    requested = boundaries.wanted()
    path_expr = _file_path_expr(monthly, tag)
    spark = requested.sparkSession
    paths = requested.filter(_IS_FILENAME_SAFE).selectExpr(*_KEY, path_expr)
    is_rerun = Location(spark, folder).exists()
    existing_files = (
        filter_existing_files(paths, folder) if is_rerun else paths.limit(0)
    )

    bodies = boundaries.bodies().filter(_IS_FILENAME_SAFE).selectExpr("*", path_expr)
    write_results = write_files(bodies, folder, carry_on=True)
    failed = requested.join(
        write_results.filter("write_error IS NOT NULL"), _KEY, "left_semi"
    )
    rejects_table = StoredTable(
        spark, f"{folder}/{REJECTS_FOLDER}", schemas.REJECTS, "issue_date"
    )
    rejects_table.replace(
        boundaries.rejects()
        .filter(_IS_FILENAME_SAFE)
        .unionByName(
            requested.filter(f"NOT {_IS_FILENAME_SAFE}").selectExpr(
                "*", "'bad_id' AS reason"
            )
        )
        .unionByName(failed.selectExpr("*", "'write_failed' AS reason")),
        boundaries.issue_dates,
    )
    rejects = rejects_table.read(boundaries.issue_dates)
    if is_rerun:
        withdraw_files(existing_files.join(rejects, _KEY, "left_semi"), folder)
    written_files = write_results.filter("write_error IS NULL").drop("write_error")
    return Delivery(folder, written_files, rejects, existing_files)


def _file_path_expr(monthly: bool, tag: str) -> str:
    name = names.boundary_file_name("station_id", "issue_date", tag)
    path = (
        f"concat({names.archive_folder('issue_date')}, '/', {name})"
        if monthly
        else name
    )
    return f"{path} AS file_path"
