"""Boundary tables of a forecast's daily members and statistics, and their CSV serialization.

Members stay in a single array column until ``to_wide`` or ``to_csv`` expands them for output.
"""

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs, let, names, text
from freshet.functions.dates import date_array
from freshet.functions.members import daily_means, member_number
from freshet.functions.units import all_present, clip_negative, to_cmd
from freshet.operators import daily
from freshet.operators.joins import fan_out_to_stations
from freshet.operators.stations import filter_resolved
from freshet.schemas import (
    FORECAST_KEY,
    MEMBER_COLUMNS,
    STATION_DAY_KEY,
    STATION_FORECAST_KEY,
    STATISTICS,
    STEP_KEY,
)

_ARRAY_AGGREGATES = {
    "max": "array_max({})".format,
    "min": "array_min({})".format,
    "mean": arrays.mean,
    "sum": arrays.total,
}
_PACKED_STATISTICS = f"array({', '.join(STATISTICS)}) AS stats"

CSV_SUMMARY_SCHEMA = (
    "header STRING, n_days BIGINT, first_date STRING, last_date STRING, member_total DOUBLE, "
    "n_members BIGINT"
)


def pair_timesteps(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Group the valid timesteps of both inputs by forecast day, as ``members`` and ``stats``.

    The inputs are aligned by date, never by row position, in one aggregation without a join.
    """
    valid_stats_expr = (
        f"if({all_present(*STATISTICS)}, array({', '.join(STATISTICS)}), NULL) AS stats"
    )
    return daily.group_latest_steps_by_day(
        members=daily.with_usable_members(ensembles),
        stats=stats.selectExpr("*", valid_stats_expr),
    )


def pair_timesteps_with_derived_stats(ensembles: DataFrame) -> DataFrame:
    """Like ``pair_timesteps``, with each timestep's statistics derived from its members."""
    steps = daily.with_member_statistics(daily.get_complete_member_steps(ensembles))
    return daily.group_steps_by_day(
        steps.selectExpr(*STEP_KEY, "members", _PACKED_STATISTICS), "members", "stats"
    )


def with_reject_reason(forecast_days: DataFrame) -> DataFrame:
    """Add the forecast's rejection ``reason`` to each of its days, or null if it is deliverable."""
    forecast_window = f"OVER (PARTITION BY {', '.join(FORECAST_KEY)})"
    return forecast_days.selectExpr(
        "*",
        f"""CASE WHEN max(size(members)) {forecast_window} = 0 OR max(size(stats)) {forecast_window} = 0
                 THEN 'no_forecast'
                 WHEN min(least(size(members), size(stats))) {forecast_window} = 0
                 THEN 'day_mismatch' END AS reason""",
    )


def aggregate_daily(forecast_days: DataFrame, average: str = "sum") -> DataFrame:
    """Aggregate each day's timesteps to ``members`` and five statistics in m3/d, within the row.

    ``average="sum"`` computes ``flow_avg`` by the existing boundary file convention; ``"mean"``
    computes the true daily average.
    """
    if average not in ("sum", "mean"):
        raise ValueError(f"average must be 'sum' or 'mean', not {average!r}")
    aggregates = daily.DAILY_AGGREGATES | {"flow_avg": average}

    def build_stat_expr(index: int, name: str) -> str:
        values = f"transform(stats, step -> {clip_negative(f'step[{index}]')})"
        return f"{to_cmd(_ARRAY_AGGREGATES[aggregates[name]](values))} AS {name}"

    return forecast_days.selectExpr(
        "* EXCEPT (members, stats)",
        f"{daily_means('members')} AS members",
        *(build_stat_expr(index, name) for index, name in enumerate(STATISTICS)),
    )


def to_wide(station_days: DataFrame) -> DataFrame:
    """Expand the 51 standard members to columns (null if absent), the rest to ``further_members``."""
    member_exprs = (
        f"get(members, {index}) AS {name}" for index, name in enumerate(MEMBER_COLUMNS)
    )
    extra_members = (
        f"slice(members, {len(MEMBER_COLUMNS) + 1}, size(members)) AS further_members"
    )
    return station_days.selectExpr(
        *STATION_DAY_KEY, *member_exprs, *STATISTICS, "bias_corrected", extra_members
    )


def from_wide(wide_df: DataFrame) -> DataFrame:
    """Pack the member columns back into a ``members`` array. The inverse of ``to_wide``."""
    standard_members = f"array_compact(array({', '.join(MEMBER_COLUMNS)}))"
    members_expr = (
        f"concat({standard_members}, coalesce(further_members, array())) AS members"
    )
    return wide_df.selectExpr(
        *STATION_DAY_KEY, members_expr, *STATISTICS, "bias_corrected"
    )


def to_csv(forecast_days: DataFrame, keys: list[str]) -> DataFrame:
    """Serialize each forecast to a CSV ``body``, sorted by date, with a column per member present.

    The format has no ``bias_corrected`` field, so ``corrected_dates`` is returned separately.
    """
    # Member columns are sorted lexicographically: 1, 10 to 19, 2, 20 to 29 and so on.
    member_sort_keys = (
        f"transform(sequence(0, n_members - 1), i -> (string({member_number('i')}), i))"
    )
    member_header = names.member_header(member_number("i"), names.PER_DAY)
    member_headers = f"transform(shown, i -> {member_header})"
    header = (
        f"concat_ws(',', '{names.DATE_HEADER}', {member_headers}, "
        f"{text.string_array(names.DAILY_STATISTIC_HEADERS)})"
    )
    flows = "concat(transform(shown, i -> get(day.members, i)), day.stats)"
    line = f"concat(day.flow_date, ',', array_join(CAST({flows} AS ARRAY<STRING>), ',', ''))"
    return (
        forecast_days.groupBy(*keys)
        .agg(
            *exprs(
                f"sort_array(collect_list((flow_date, members, {_PACKED_STATISTICS}))) AS days",
                "max(size(members)) AS n_members",
                "sort_array(collect_list(if(bias_corrected, flow_date, NULL))) AS corrected_dates",
            )
        )
        .selectExpr("*", f"sort_array({member_sort_keys}).i AS shown")
        .selectExpr(
            *keys,
            "corrected_dates",
            rf"concat_ws('\n', {header}, transform(days, day -> {line}), '') AS body",
        )
    )


def from_csv(files: DataFrame) -> DataFrame:
    """Parse ``to_csv`` output into daily rows, resolving columns from each file's own header."""
    expected_headers = text.string_array(
        names.DAILY_MEMBER_HEADERS + names.DAILY_STATISTIC_HEADERS
    )
    numbers_expr = "try_cast(slice(cells, 2, size(cells)) AS ARRAY<DOUBLE>)"
    ordered_flows = let(
        "numbers", numbers_expr, "transform(places, place -> get(numbers, place - 1))"
    )
    flow_exprs = (
        f"flows[{i}] AS {name}" for i, name in enumerate(MEMBER_COLUMNS + STATISTICS)
    )
    return (
        files.selectExpr("*", f"{text.lines('body')} AS lines")
        .selectExpr(
            "*",
            f"{text.indexes_of(text.split_cells('lines[0]'), expected_headers)} AS places",
        )
        .selectExpr("*", "explode(slice(lines, 2, size(lines))) AS line")
        .selectExpr("*", f"{text.split_cells('line')} AS cells")
        .selectExpr("*", "date(cells[0]) AS flow_date", f"{ordered_flows} AS flows")
        .selectExpr(
            *STATION_DAY_KEY,
            *flow_exprs,
            "array_contains(corrected_dates, flow_date) AS bias_corrected",
        )
    )


def summarize_csv(bodies: Iterable[str]) -> list[tuple]:
    """Return a ``CSV_SUMMARY_SCHEMA`` tuple for each body in a batch of ``to_csv`` output.

    Arrow parses the whole batch's cells at once. Values are summed line by line, in file order.
    """
    files = [
        list(filter(None, body.replace("\r\n", "\n").split("\n"))) for body in bodies
    ]
    n_members = np.array([lines[0].count(",") - len(STATISTICS) for lines in files])
    day_to_file = np.repeat(np.arange(len(files)), [len(lines) - 1 for lines in files])
    days = pa.array([line for lines in files for line in lines[1:]], pa.string())
    days = pc.split_pattern(days, ",")
    cells = days.flatten()
    cell_to_day = days.value_parent_indices().to_numpy()
    column_indices = np.arange(len(cells)) - days.offsets.to_numpy()[cell_to_day]
    member_mask = (column_indices > 0) & (
        column_indices <= n_members[day_to_file][cell_to_day]
    )
    member_mask &= pc.binary_length(cells).to_numpy() > 0
    flows = cells.filter(member_mask).cast(pa.float64()).to_numpy()
    day_totals = np.bincount(cell_to_day[member_mask], flows, len(days))
    file_totals = np.bincount(day_to_file, day_totals, len(files))

    def build_summary(
        lines: list[str], member_total: float, member_count: int
    ) -> tuple:
        header, *data_lines = lines
        first_date, last_date = (
            data_lines[i].partition(",")[0] if data_lines else None for i in (0, -1)
        )
        return (
            header,
            len(data_lines),
            first_date,
            last_date,
            member_total,
            member_count,
        )

    return list(map(build_summary, files, file_totals.tolist(), n_members.tolist()))


def manifest(files: DataFrame) -> DataFrame:
    """Flatten each file's ``summary`` to its header, date coverage, and member total and count."""
    return files.selectExpr(
        "file_path",
        "station_id",
        "issue_date",
        "summary.header",
        "summary.n_days",
        "date(summary.first_date) AS first_date",
        "date(summary.last_date) AS last_date",
        "summary.member_total",
        "summary.n_members",
    )


def rejects(
    stations: DataFrame, forecasts: DataFrame, issue_dates: Iterable[dt.date]
) -> DataFrame:
    """Return each requested station and issue date with no boundary, and the first ``reason``.

    ``forecasts`` holds one row per known forecast, whose ``reason`` is null if it is deliverable.
    """
    requested = stations.selectExpr(
        "*", f"explode({date_array(issue_dates)}) AS issue_date"
    )
    outcomes = forecasts.selectExpr(
        *FORECAST_KEY, "coalesce(reason, 'delivered') AS outcome"
    )
    station_outcomes = fan_out_to_stations(
        outcomes,
        filter_resolved(stations),
        filter_resolved(requested),
        "issue_date",
        keep_unmatched=True,
    ).selectExpr(
        *STATION_FORECAST_KEY, "reach_id", "coalesce(outcome, 'no_forecast') AS reason"
    )
    unresolved = requested.filter("reach_id IS NULL").select(*station_outcomes.columns)
    return station_outcomes.filter("reason <> 'delivered'").union(unresolved)
