"""Queries that run the boundary jobs and return their output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.dates import by_end_of_issue_date
from freshet.operators import boundary, downloads
from freshet.plans import backfill, delivery
from freshet.plans.inputs import Inputs
from freshet.queries.bias import (
    CORRECT_ENSEMBLES_SQL,
    CORRECT_STATS_SQL,
    FIT_BIAS_CURVES_SQL,
)
from freshet.queries.daily import (
    DAILY_FLOW_STATS_SQL,
    DAILY_MEMBER_FLOWS_SQL,
    ENSEMBLE_STEP_STATS_SQL,
    daily_members_sql,
    daily_stats_sql,
)
from freshet.queries.sql import latest_load_sql, with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL, UNPLACED_STATIONS_SQL
from freshet.session import new_scratch_path

# Default issue date for single-day queries. Its forecasts span a leap day and a month boundary.
LEAP_DAY = dt.date(2024, 2, 29)


def wide_boundary_sql(
    members_sql: str, stats_sql: str, key_col: str = "reach_id"
) -> str:
    """Build SQL that pivots daily members into columns and joins the daily statistics.

    Only forecasts whose members and statistics cover the same dates are included.
    """
    member_cols = ", ".join(
        f"max(flow_cmd) FILTER (member = {n}) AS ensemble_{n:02d}" for n in range(1, 52)
    )
    return f"""
    SELECT {key_col}, issue_date, flow_date, COLUMNS('^ensemble_'),
           flow_max, flow_p75, flow_avg, flow_p25, flow_min
    FROM (SELECT {key_col}, issue_date, flow_date, {member_cols} FROM ({members_sql}) GROUP BY ALL)
    FULL JOIN ({stats_sql}) USING ({key_col}, issue_date, flow_date)
    QUALIFY bool_and(ensemble_01 IS NOT NULL AND flow_max IS NOT NULL)
            OVER (PARTITION BY {key_col}, issue_date)"""


def per_station_sql(per_reach_sql: str) -> str:
    """Build SQL that joins resolved stations to reach-level rows on ``reach_id``."""
    return f"""
    SELECT * EXCLUDE (reach_id, source)
    FROM ({RESOLVE_STATION_REACHES_SQL}) JOIN ({per_reach_sql}) USING (reach_id)"""


def boundary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the boundary table for all requested stations and issue dates."""
    store = backfill.backfill(
        Inputs(spark, folder), new_scratch_path(spark, "backfill")
    )
    return store.boundary.read().drop("bias_corrected", "further_members")


BOUNDARY_BACKFILL_SQL = per_station_sql(
    wide_boundary_sql(DAILY_MEMBER_FLOWS_SQL, DAILY_FLOW_STATS_SQL)
)


def corrected_boundary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the boundary table, bias-corrected where a station has a curve."""
    output_path = new_scratch_path(spark, "backfill")
    store = backfill.backfill(Inputs(spark, folder), output_path, bias_corrected=True)
    return store.boundary.read().drop("further_members")


CORRECTED_BOUNDARY_BACKFILL_SQL = with_ctes(
    """
    SELECT *, EXISTS (SELECT 1 FROM fitted c
                      WHERE c.station_id = d.station_id AND c.cal_month = month(d.flow_date))
                  AS bias_corrected
    FROM days d""",
    fitted=FIT_BIAS_CURVES_SQL,
    days=wide_boundary_sql(
        daily_members_sql(CORRECT_ENSEMBLES_SQL, "station_id"),
        daily_stats_sql(CORRECT_STATS_SQL, "station_id"),
        "station_id",
    ),
)


def daily_boundary_run(
    spark: SparkSession, folder: str, issue_date: dt.date = LEAP_DAY
) -> DataFrame:
    """Write the boundary files for one issue date and read them back."""
    output_path = new_scratch_path(spark, "daily")
    result = delivery.run_daily(
        Inputs(spark, folder), output_path, issue_date=issue_date
    )
    return result.read_back().drop("bias_corrected")


DAILY_BOUNDARY_RUN_SQL = (
    f"SELECT * FROM ({BOUNDARY_BACKFILL_SQL}) WHERE issue_date = DATE '{LEAP_DAY}'"
)


def corrected_boundary_run(
    spark: SparkSession, folder: str, issue_date: dt.date = LEAP_DAY
) -> DataFrame:
    """Write the bias-corrected boundary files for one issue date and read them back."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "daily")
    result = delivery.run_daily(
        inputs, output_path, issue_date=issue_date, bias_corrected=True
    )
    return result.read_back()


CORRECTED_BOUNDARY_RUN_SQL = f"SELECT * FROM ({CORRECTED_BOUNDARY_BACKFILL_SQL}) WHERE issue_date = DATE '{LEAP_DAY}'"


def boundary_from_members(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the boundary table from ensembles only, using a true daily mean."""
    df = backfill.backfill_from_members(
        Inputs(spark, folder), new_scratch_path(spark, "backfill")
    )
    return df.drop("bias_corrected", "further_members")


BOUNDARY_FROM_MEMBERS_SQL = per_station_sql(
    wide_boundary_sql(
        DAILY_MEMBER_FLOWS_SQL,
        f"""SELECT * REPLACE (flow_mean AS flow_avg)
            FROM ({daily_stats_sql(ENSEMBLE_STEP_STATS_SQL)})""",
    )
)


def monthly_archive_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish boundary files for all issue dates to a monthly archive and return its manifest."""
    path = new_scratch_path(spark, "archive")
    return (
        delivery.publish_archive(Inputs(spark, folder), path)
        .manifest()
        .drop("n_members")
    )


ARCHIVE_PATH_SQL = """strftime(issue_date, 'forecasted_boundary_%m_%Y/') || station_id
    || strftime(issue_date, '_FLOW_cmd_forecast_%Y%m%d.csv')"""

MONTHLY_ARCHIVE_PUBLISH_SQL = with_ctes(
    f"""
    SELECT {ARCHIVE_PATH_SQL} AS file_path, station_id, issue_date,
           'date,' || names || ',flow_max_m^3/d,flow_75%_m^3/d,flow_avg_m^3/d,flow_25%_m^3/d'
               || ',flow_min_m^3/d' AS header,
           n_days, first_date, last_date, member_total
    FROM totals JOIN headers USING (station_id, issue_date)""",
    cells=f"""
        FROM ({per_station_sql(DAILY_MEMBER_FLOWS_SQL)})
        SEMI JOIN ({BOUNDARY_BACKFILL_SQL}) USING (station_id, issue_date)""",
    totals="""
        SELECT station_id, issue_date, count(DISTINCT flow_date) AS n_days,
               min(flow_date) AS first_date, max(flow_date) AS last_date,
               sum(flow_cmd) AS member_total
        FROM cells GROUP BY ALL""",
    headers="""
        SELECT station_id, issue_date,
               string_agg(printf('ensemble_%02d_m^3/d', member), ',' ORDER BY member::VARCHAR)
                   AS names
        FROM (SELECT DISTINCT station_id, issue_date, member FROM cells) GROUP BY ALL""",
)


def daily_delivery_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery outcomes per station and issue date for two consecutive runs.

    Run 1 uses data loaded by the end of the issue date. Run 2 adds late files and revisions.
    """
    inputs = Inputs(spark, folder)
    path = new_scratch_path(spark, "archive")
    is_on_time = by_end_of_issue_date("loaded_at")
    on_time_tables = {
        name: inputs[name].filter(is_on_time) for name in ("ensembles", "stats")
    }

    def run_delivery(run_no: int, run_inputs: Inputs) -> DataFrame:
        result = delivery.archive_daily_run(
            run_inputs, path, issue_dates=inputs.issue_dates
        )
        return result.outcomes().selectExpr(f"{run_no} AS run_no", "*")

    return run_delivery(1, inputs.replacing(**on_time_tables)).union(
        run_delivery(2, inputs)
    )


def deliverable_sql(load_filter: str) -> str:
    """Build SQL that summarizes each forecast and checks that its products cover the same dates.

    Only forecasts with both ensembles and statistics matching ``load_filter`` are included.
    """

    def latest_sql(table: str) -> str:
        return latest_load_sql(
            f"(FROM {table} WHERE {load_filter})", "reach_id, issue_date, ts"
        )

    select_cols = (
        "reach_id, issue_date, list(DISTINCT flow_date ORDER BY flow_date) AS days"
    )
    return f"""
    SELECT reach_id, issue_date, m.days = s.days AS days_agree, len(m.days) AS n_days,
           n_members, member_total
    FROM (SELECT {select_cols}, count(DISTINCT member) AS n_members, sum(flow_cmd) AS member_total
          FROM ({daily_members_sql(latest_sql("ensemble_raw"))}) GROUP BY ALL) m
    JOIN (SELECT {select_cols} FROM ({daily_stats_sql(latest_sql("stats_raw"))}) GROUP BY ALL) s
         USING (reach_id, issue_date)"""


DAILY_DELIVERY_CYCLE_SQL = with_ctes(
    f"""
    SELECT run_no, issue_date, station_id,
           CASE WHEN failure IS NULL THEN if(existed, 'replaced', 'written')
                ELSE if(existed, 'withdrawn', 'skipped') END AS outcome,
           failure AS reason, if(failure IS NULL, {ARCHIVE_PATH_SQL}, NULL) AS file_path,
           if(failure IS NULL, n_members, NULL) AS n_members,
           if(failure IS NULL, n_days, NULL) AS n_days,
           if(failure IS NULL, member_total, NULL) AS member_total
    FROM (SELECT *, lag(failure IS NULL) OVER (PARTITION BY station_id, issue_date ORDER BY run_no)
                        AS existed
          FROM judged)""",
    forecasts=f"""
        SELECT 1 AS run_no, * FROM ({deliverable_sql("loaded_at < issue_date + INTERVAL 1 DAY")})
        UNION ALL SELECT 2, * FROM ({deliverable_sql("true")})""",
    wanted="""
        FROM (VALUES (1), (2)) runs(run_no), (SELECT DISTINCT station_id FROM requested_stations),
             (SELECT issue_date FROM ensemble_raw UNION SELECT issue_date FROM stats_raw)""",
    judged=f"""
        SELECT *, CASE WHEN contains(station_id, '/') OR contains(station_id, chr(0))
                            OR strlen(station_id) > 200 THEN 'bad_id'
                       WHEN reason IS NOT NULL THEN reason
                       WHEN days_agree IS NULL THEN 'no_forecast'
                       WHEN NOT days_agree THEN 'day_mismatch' END AS failure
        FROM wanted LEFT JOIN ({UNPLACED_STATIONS_SQL}) USING (station_id)
        LEFT JOIN ({RESOLVE_STATION_REACHES_SQL}) USING (station_id)
        LEFT JOIN forecasts USING (run_no, reach_id, issue_date)""",
)


def station_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested station and issue date with no boundary, with the rejection reason."""
    inputs = Inputs(spark, folder)
    coverage = downloads.compute_forecast_coverage(
        inputs.served("ensembles"), inputs.served("stats")
    )
    return boundary.rejects(inputs.placed, coverage, inputs.issue_dates)


STATION_REJECTS_SQL = with_ctes(
    f"""
    SELECT station_id, issue_date, reach_id,
           coalesce(reason, CASE WHEN has_both THEN 'day_mismatch' ELSE 'no_forecast' END) AS reason
    FROM lacking
    LEFT JOIN ({UNPLACED_STATIONS_SQL}) USING (station_id)
    LEFT JOIN ({RESOLVE_STATION_REACHES_SQL}) USING (station_id)
    LEFT JOIN forecasts USING (reach_id, issue_date)""",
    lacking=f"""
        SELECT station_id, issue_date
        FROM requested_stations,
             (SELECT issue_date FROM ensemble_raw UNION SELECT issue_date FROM stats_raw)
        EXCEPT SELECT station_id, issue_date FROM ({BOUNDARY_BACKFILL_SQL})""",
    forecasts=f"""
        SELECT reach_id, issue_date, true AS has_both FROM ({DAILY_MEMBER_FLOWS_SQL})
        INTERSECT SELECT reach_id, issue_date, true FROM ({DAILY_FLOW_STATS_SQL})""",
)
