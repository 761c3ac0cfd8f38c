"""Queries over raw provider responses in the landing table."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans import ingest
from freshet.plans.inputs import Inputs
from freshet.queries.daily import CURRENT_ENSEMBLES_SQL
from freshet.queries.sql import DECIMAL_NUMBER, NON_EMPTY_LINES, nan_as_null, with_ctes
from freshet.session import new_scratch_path

CHECKED_FILES_SQL = f"""
SELECT *, CASE
    WHEN len(lines) = 0 THEN 'empty'
    WHEN header[1] = 'datetime' AND len(header) > 1 AND list_unique(header) = len(header) AND (
         product = 'ensembles' AND list_has_all(header,
             list_transform(range(1, len(header)), lambda n: printf('ensemble_%02d_m^3/s', n)))
      OR product = 'stats' AND list_has_all(header, ['flow_max_m^3/s', 'flow_75%_m^3/s',
             'flow_avg_m^3/s', 'flow_25%_m^3/s', 'flow_min_m^3/s'])) THEN 'accepted'
    ELSE 'bad_header' END AS status
FROM (SELECT *, string_split(lines[1], ',') AS header
      FROM (SELECT * EXCLUDE (body), {NON_EMPTY_LINES} AS lines FROM landing_files))"""

GOOD_LINES_SQL = f"""
SELECT * FROM (
    SELECT *, try_strptime(cells[1], '%Y-%m-%d %H:%M:%S+00:00') AS ts
    FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_number,
                 string_split(unnest(lines), ',') AS cells
          FROM ({CHECKED_FILES_SQL}) WHERE status = 'accepted'))
WHERE len(cells) = len(header) AND strftime(ts, '%Y-%m-%d %H:%M:%S+00:00') = cells[1]
  AND list_bool_and(list_transform(
          cells[2:], lambda c: regexp_full_match(c, '|(?i:nan)|{DECIMAL_NUMBER}')))"""

LANDED_CELLS_SQL = f"""
SELECT * EXCLUDE (cell), {nan_as_null("try_cast(cell AS DOUBLE)")} AS cms
FROM (SELECT file_id, ts, reach_id, issue_date, loaded_at, product,
             unnest(header[2:]) AS label, unnest(cells[2:]) AS cell
      FROM (SELECT * FROM ({GOOD_LINES_SQL})
            QUALIFY line_number = max(line_number) OVER (PARTITION BY file_id, ts)))"""

LANDED_ENSEMBLES_SQL = f"""
SELECT file_id, ts, reach_id, issue_date, list(cms ORDER BY label) AS flows, loaded_at
FROM ({LANDED_CELLS_SQL}) WHERE product = 'ensembles' GROUP BY ALL"""


def latest_file_sql(source_sql: str) -> str:
    """Build SQL that deduplicates forecast timesteps, keeping the row from the latest file."""
    return f"""
    SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (
        PARTITION BY reach_id, issue_date, ts ORDER BY loaded_at DESC, file_id DESC) = 1"""


def landing_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed data and return each landed response's status and line counts."""
    return ingest.validate(
        Inputs(spark, folder)["landing"], new_scratch_path(spark, "landing")
    )


LANDING_VALIDATION_REPORT_SQL = f"""
SELECT file_id, status, coalesce(good, 0) AS good_lines,
       CASE WHEN status = 'accepted' THEN len(lines) - 1 - good_lines ELSE 0 END AS bad_lines
FROM ({CHECKED_FILES_SQL})
LEFT JOIN (SELECT file_id, count(*) AS good FROM ({GOOD_LINES_SQL}) GROUP BY 1) USING (file_id)"""


def merge_landed_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current raw ensembles, upsert the landed forecasts and return the result."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "merge")
    ingest.upsert_ensembles(inputs["ensembles"], output_path)
    return ingest.merge_landed(inputs["landing"], output_path)


MERGE_LANDED_FORECASTS_SQL = with_ctes(
    f"""
    SELECT reach_id, issue_date, ts,
           list_transform(CASE WHEN taken THEN new_flows ELSE flows END,
                          lambda v: {nan_as_null("v")}) AS flows,
           CASE WHEN taken THEN new_at ELSE loaded_at END AS loaded_at, outcome
    FROM (SELECT *, outcome IN ('inserted', 'updated') AS taken FROM sides)""",
    sides=f"""
        SELECT reach_id, issue_date, ts, s.flows, s.loaded_at, u.flows AS new_flows,
               u.loaded_at AS new_at,
               CASE WHEN s.loaded_at IS NULL THEN 'inserted'
                    WHEN u.loaded_at IS NULL THEN 'untouched'
                    WHEN u.loaded_at > s.loaded_at THEN 'updated' ELSE 'stale' END AS outcome
        FROM ({CURRENT_ENSEMBLES_SQL}) s
        FULL JOIN ({latest_file_sql(LANDED_ENSEMBLES_SQL)}) u USING (reach_id, issue_date, ts)""",
)
