"""Queries over the archive of boundary files written by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import archive, verification
from freshet.plans.inputs import Inputs
from freshet.queries.history import OBSERVED_DAYS_SQL
from freshet.queries.sql import DECIMAL_NUMBER, NON_EMPTY_LINES, with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL

NAMED_FILES_SQL = r"""
SELECT file_path, body, part.station AS station_id,
       try_strptime(part.day, '%Y%m%d')::DATE AS issue_date,
       part.folder <> strftime(issue_date, 'forecasted_boundary_%m_%Y') AS misfiled
FROM (SELECT *, regexp_extract(file_path, '(?s)^(.+)/([^/]*)_FLOW_cmd_forecast_(\d{8})\.csv$',
                               ['folder', 'station', 'day']) AS part
      FROM archive_files)"""

CHOSEN_FILES_SQL = f"""
SELECT * FROM ({NAMED_FILES_SQL}) WHERE issue_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, issue_date ORDER BY misfiled, file_path) = 1"""

_STEPS_PER_DAY = """CASE WHEN flow_date - issue_date BETWEEN 0 AND 5 THEN 8
                        WHEN flow_date - issue_date BETWEEN 6 AND 14 THEN 4
                        WHEN flow_date - issue_date = 15 THEN 1 END"""
_STATISTICS = {"max": "max", "p75": "75%", "avg": "avg", "p25": "25%", "min": "min"}
_STATISTIC_COLUMNS = ", ".join(
    f"max(cmd) FILTER (label = 'flow_{label}_m^3/d') AS flow_{name}"
    for name, label in _STATISTICS.items()
)


def data_lines_sql(files_sql: str) -> str:
    """Build SQL for the files' data lines, with ``flow_date`` set on complete, validly dated lines."""
    return f"""
    SELECT *, CASE WHEN len(cells) = len(header)
                    AND strftime(try_cast(stamp AS DATE), '%Y-%m-%d') = stamp
                   THEN try_cast(stamp AS DATE) END AS flow_date
    FROM (SELECT *, cells[list_position(header, 'date')] AS stamp
          FROM (SELECT file_path, station_id, issue_date, string_split(lines[1], ',') AS header,
                       generate_subscripts(lines[2:], 1) AS line_number,
                       string_split(unnest(lines[2:]), ',') AS cells
                FROM (SELECT *, {NON_EMPTY_LINES} AS lines FROM ({files_sql}))))"""


def cells_sql(lines_sql: str) -> str:
    """Build SQL that unpivots lines into each cell's column ``label`` and numeric ``cmd`` or null."""
    return f"""
    SELECT * EXCLUDE (header, cells),
           CASE WHEN regexp_full_match(cells[place], '{DECIMAL_NUMBER}')
                THEN try_cast(cells[place] AS DOUBLE) END AS cmd
    FROM (SELECT *, unnest(header) AS label, generate_subscripts(header, 1) AS place FROM ({lines_sql}))
    WHERE place = list_position(header, label)"""


ARCHIVED_CELLS_SQL = cells_sql(f"""
    SELECT * FROM ({data_lines_sql(CHOSEN_FILES_SQL)}) WHERE flow_date IS NOT NULL
    QUALIFY line_number = max(line_number) OVER (PARTITION BY file_path, flow_date)""")

ARCHIVED_MEMBERS_SQL = rf"""
SELECT station_id, issue_date, flow_date, substr(label, 10, 2)::INT AS member, cmd AS flow_cmd
FROM ({ARCHIVED_CELLS_SQL}) WHERE regexp_full_match(label, 'ensemble_\d\d_m\^3/d')"""


def migrate_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the CSV archive to a typed boundary table, restoring the true daily mean."""
    return archive.boundary_rows(Inputs(spark, folder)["archive"])


MIGRATE_ARCHIVE_SQL = (
    "SELECT station_id, issue_date, flow_date, "
    + "".join(
        f"max(cmd) FILTER (label = 'ensemble_{n:02d}_m^3/d') AS ensemble_{n:02d}, "
        for n in range(1, 52)
    )
    + f"""{_STATISTIC_COLUMNS}, flow_avg / {_STEPS_PER_DAY} AS flow_mean
    FROM ({ARCHIVED_CELLS_SQL}) GROUP BY station_id, issue_date, flow_date"""
)


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each archive file against the format that water models require."""
    return archive.audit(Inputs(spark, folder)["archive"])


ARCHIVE_AUDIT_SQL = with_ctes(
    f"""
    SELECT file_path, CASE
        WHEN issue_date IS NULL THEN 'stray'
        WHEN misfiled THEN 'misfiled'
        WHEN list_sort(string_split({NON_EMPTY_LINES}[1], ',')) IS DISTINCT FROM list_sort(
                 list_transform(range(1, 52), lambda n: printf('ensemble_%02d_m^3/d', n))
                 || ['date', 'flow_max_m^3/d', 'flow_75%_m^3/d', 'flow_avg_m^3/d',
                     'flow_25%_m^3/d', 'flow_min_m^3/d']) THEN 'header'
        WHEN file_path NOT IN (SELECT file_path FROM well_dated) THEN 'days'
        WHEN unreadable THEN 'values'
        WHEN disordered THEN 'order'
        WHEN off_average THEN 'average' ELSE 'ok' END AS verdict
    FROM files LEFT JOIN faults USING (file_path)""",
    files=NAMED_FILES_SQL,
    data_lines=data_lines_sql("SELECT * FROM files"),
    well_dated="""
        SELECT file_path FROM data_lines GROUP BY 1
        HAVING count(*) = 16 AND count(*) FILTER (flow_date - issue_date = line_number - 1) = 16""",
    days=f"""
        SELECT file_path, issue_date, flow_date, {_STATISTIC_COLUMNS},
               bool_or(cmd IS NULL OR cmd < 0) AS unreadable,
               min(cmd) FILTER (label LIKE 'ensemble%') AS least_member,
               max(cmd) FILTER (label LIKE 'ensemble%') AS greatest_member,
               avg(cmd) FILTER (label LIKE 'ensemble%') AS member_mean
        FROM ({cells_sql("SELECT * FROM data_lines")}) WHERE label <> 'date' GROUP BY ALL""",
    faults=f"""
        SELECT file_path, bool_or(unreadable) AS unreadable,
               bool_or(greatest(flow_min - flow_p25, flow_p25 - flow_p75, flow_p75 - flow_max,
                                flow_min - least_member, greatest_member - flow_max)
                       > 1e-6 * flow_max) AS disordered,
               bool_or(member_mean > 1e-6 AND abs(flow_avg / {_STEPS_PER_DAY} - member_mean)
                                              > 1e-6 * member_mean) AS off_average
        FROM days GROUP BY 1""",
)


def archive_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the issue date ranges for which a station has no file."""
    return archive.gaps(Inputs(spark, folder)["archive"])


ARCHIVE_GAPS_SQL = with_ctes(
    """
    SELECT a.station_id, a.issue_date + 1 AS gap_start, min(b.issue_date) - 1 AS gap_end,
           (min(b.issue_date) - a.issue_date - 1)::INT AS n_days
    FROM filed a JOIN filed b ON b.station_id = a.station_id AND b.issue_date > a.issue_date
    GROUP BY a.station_id, a.issue_date HAVING n_days > 0""",
    filed=f"SELECT station_id, issue_date FROM ({NAMED_FILES_SQL}) WHERE body <> ''",
)


def archive_shared_reach_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether stations that share a reach have identical files."""
    inputs = Inputs(spark, folder)
    return archive.shared_reach_check(inputs["archive"], inputs.stations)


ARCHIVE_SHARED_REACH_CHECK_SQL = f"""
SELECT reach_id, issue_date, count(*) AS n_stations,
       count(DISTINCT coalesce(body, '')) AS n_versions, count(*) - max(alike) AS n_deviating
FROM (SELECT *, count(*) OVER (PARTITION BY reach_id, issue_date, coalesce(body, '')) AS alike
      FROM ({CHOSEN_FILES_SQL}) JOIN ({RESOLVE_STATION_REACHES_SQL}) USING (station_id))
GROUP BY reach_id, issue_date HAVING count(*) >= 2"""


def archive_forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Score the archived forecasts against gauge observations, per station and issue month."""
    inputs = Inputs(spark, folder)
    return verification.compute_archive_skill(
        archive.member_days(inputs["archive"]), inputs.observations
    )


ARCHIVE_FORECAST_SKILL_SQL = f"""
SELECT station_id, date_trunc('month', issue_date)::DATE AS issue_month,
       count(DISTINCT issue_date) AS n_issues, count(*) AS n_cases,
       avg(forecast - obs_cmd) AS mean_error, avg(abs(forecast - obs_cmd)) AS mae
FROM (SELECT station_id, issue_date, flow_date, avg(flow_cmd) AS forecast
      FROM ({ARCHIVED_MEMBERS_SQL}) WHERE flow_cmd IS NOT NULL GROUP BY ALL)
JOIN ({OBSERVED_DAYS_SQL}) USING (station_id, flow_date)
GROUP BY ALL"""
