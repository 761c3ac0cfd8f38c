"""Backfill jobs for the stored boundary table, which is partitioned by issue date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet import schemas
from freshet.operators import boundary
from freshet.operators.joins import fan_out_to_stations
from freshet.plans.boundaries import Boundaries
from freshet.plans.curves import read_curves, store_curves
from freshet.plans.inputs import Inputs
from freshet.sources.store import StoredTable

# Each task writes one file per issue date. Above this many dates, rebalance by date before writing.
_FILES_PER_TASK = 31


class BoundaryStore:
    """A folder containing the ``boundary`` and ``rejects`` tables for the same issue dates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.boundary = StoredTable(
            spark, f"{folder}/boundary", schemas.BOUNDARY, "issue_date"
        )
        self.rejects = StoredTable(
            spark, f"{folder}/rejects", schemas.REJECTS, "issue_date"
        )

    def replace(self, boundaries: Boundaries, progress: dict | None = None) -> None:
        """Overwrite the partitions for ``boundaries.issue_dates`` in both tables.

        The boundary table is written last because its commit marks the dates as complete.
        """
        dates = boundaries.issue_dates
        self.rejects.replace(boundaries.rejects(), dates)
        rebalance = len(dates) > _FILES_PER_TASK
        self.boundary.replace(boundaries.table(), dates, progress, rebalance)


def backfill(
    inputs: Inputs,
    folder: str,
    issue_dates: Sequence[dt.date] | None = None,
    bias_corrected: bool = False,
    average: str = "sum",
    dates_per_commit: int = 31,
) -> BoundaryStore:
    """Build the boundary table for some or all issue dates, overwriting only those partitions.

    Dates are committed in batches, and each commit records the dates still pending. Repeating the
    same call after an interruption processes only those dates and reuses the stored curves. After a
    completed run, it starts from scratch.
    """
    store = BoundaryStore(inputs.spark, folder)
    dates = sorted(set(inputs.issue_dates if issue_dates is None else issue_dates))
    request = {
        "dates": list(map(str, dates)),
        "corrected": bias_corrected,
        "average": average,
    }
    progress = store.boundary.progress
    is_resuming = progress.get("request") == request and bool(progress["pending"])
    pending = progress["pending"] if is_resuming else request["dates"]

    curves = None
    if bias_corrected:
        path = f"{folder}/curves"
        curves = (
            read_curves(inputs.spark, path)
            if is_resuming
            else store_curves(inputs, path)
        )

    while pending:
        batch = pending[:dates_per_commit]
        pending = pending[dates_per_commit:]
        boundaries = Boundaries(
            inputs, list(map(dt.date.fromisoformat, batch)), curves, average
        )
        store.replace(boundaries, {"request": request, "pending": pending})
    return store


def backfill_from_members(inputs: Inputs, folder: str) -> DataFrame:
    """Rebuild the full boundary table from ensemble members only, using a true daily mean."""
    daily_flows = boundary.aggregate_daily(
        boundary.pair_timesteps_with_derived_stats(inputs.served("ensembles")),
        average="mean",
    )
    station_flows = fan_out_to_stations(
        daily_flows.selectExpr("*", "false AS bias_corrected"), inputs.stations
    )
    table = BoundaryStore(inputs.spark, folder).boundary
    table.replace(boundary.to_wide(station_flows))
    return table.read()
