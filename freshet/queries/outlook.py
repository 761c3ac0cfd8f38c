"""Forecast outlook queries: time series, revisions, volumes, peaks and scenarios."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import daily, outlook, scenarios
from freshet.plans.inputs import Inputs
from freshet.queries.daily import (
    CURRENT_ENSEMBLES_SQL,
    DAILY_FLOW_STATS_SQL,
    DAILY_MEMBER_FLOWS_SQL,
    complete_member_values_sql,
)
from freshet.queries.history import OBSERVED_DAYS_SQL
from freshet.queries.sql import with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL


def continuous_station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily series per station from observed flow, falling back to the latest forecast."""
    inputs = Inputs(spark, folder)
    return outlook.build_continuous_series(
        inputs.observations, inputs.stat_days, inputs.stations
    )


CONTINUOUS_STATION_SERIES_SQL = f"""
SELECT * FROM (
    SELECT station_id, flow_date, obs_cmd AS flow_cmd, 'observed' AS source,
           NULL::DATE AS issue_date
    FROM ({OBSERVED_DAYS_SQL})
    UNION ALL
    SELECT station_id, flow_date, flow_mean, 'forecast', issue_date
    FROM ({RESOLVE_STATION_REACHES_SQL}) JOIN ({DAILY_FLOW_STATS_SQL}) USING (reach_id))
QUALIFY row_number() OVER (
    PARTITION BY station_id, flow_date ORDER BY issue_date DESC NULLS FIRST) = 1"""


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Track how the forecast for each flow date changes between issues."""
    return outlook.revisions(daily.compute_daily_stats(Inputs(spark, folder)["stats"]))


FORECAST_REVISIONS_SQL = with_ctes(
    """
    SELECT d.reach_id, d.flow_date, d.issue_date, d.lead_days, d.flow_mean,
           max(e.issue_date) AS previous_issue_date,
           arg_max(e.flow_mean, e.issue_date) AS previous_mean,
           d.flow_mean / nullif(previous_mean, 0) AS ratio,
           least(d.flow_mean, min(e.flow_mean)) AS low_so_far,
           greatest(d.flow_mean, max(e.flow_mean)) AS high_so_far
    FROM days d LEFT JOIN days e
      ON e.reach_id = d.reach_id AND e.flow_date = d.flow_date AND e.issue_date < d.issue_date
    GROUP BY 1, 2, 3, 4, 5""",
    days=DAILY_FLOW_STATS_SQL,
)


def cumulative_volume_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative volume through each forecast day and its spread across members."""
    return outlook.compute_cumulative_volume_bands(
        daily.member_days(Inputs(spark, folder)["ensembles"])
    )


CUMULATIVE_VOLUME_BANDS_SQL = f"""
SELECT reach_id, issue_date, flow_date, n_days, count(*) AS n_members, min(volume) AS volume_min,
       quantile_cont(volume, 0.25) AS volume_p25, avg(volume) AS volume_mean,
       quantile_cont(volume, 0.75) AS volume_p75, max(volume) AS volume_max
FROM (SELECT *, dense_rank() OVER (PARTITION BY reach_id, issue_date ORDER BY flow_date) AS n_days,
             sum(flow_cmd) OVER (PARTITION BY reach_id, issue_date, member ORDER BY flow_date)
                 AS volume
      FROM ({DAILY_MEMBER_FLOWS_SQL}))
GROUP BY ALL"""


def system_total_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each member's daily flow across all stations, counting shared reaches once."""
    inputs = Inputs(spark, folder)
    return outlook.compute_system_total_flow(inputs.member_days, inputs.stations)


SYSTEM_TOTAL_FLOW_SQL = f"""
SELECT issue_date, flow_date, member, count(*) FILTER (leads) AS n_reaches,
       sum(flow_cmd) FILTER (leads) AS reach_total_cmd, count(*) AS n_stations,
       sum(flow_cmd) AS station_total_cmd
FROM ({DAILY_MEMBER_FLOWS_SQL})
JOIN (SELECT reach_id, station_id = min(station_id) OVER (PARTITION BY reach_id) AS leads
      FROM ({RESOLVE_STATION_REACHES_SQL})) USING (reach_id)
GROUP BY ALL"""


def peak_flow_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the magnitude and timing of each forecast's peak flow at sub-daily resolution."""
    return outlook.compute_peak_outlook(
        daily.get_complete_member_steps(Inputs(spark, folder)["ensembles"])
    )


PEAK_FLOW_OUTLOOK_SQL = f"""
SELECT reach_id, issue_date, count(*) AS n_members, min(peak) AS peak_min,
       list(peak ORDER BY peak)[(count(*) + 1) // 2] AS peak_median, max(peak) AS peak_max,
       min(ts) AS earliest_peak_ts, list(ts ORDER BY ts)[(count(*) + 1) // 2] AS median_peak_ts,
       max(ts) AS latest_peak_ts, first(member ORDER BY peak DESC, member) AS top_member
FROM (SELECT *, greatest(cms, 0) AS peak FROM ({complete_member_values_sql()})
      QUALIFY row_number() OVER (
          PARTITION BY reach_id, issue_date, member ORDER BY peak DESC, ts) = 1)
GROUP BY reach_id, issue_date"""


def lagged_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Pool the members of three consecutive issues into a more stable time-lagged ensemble."""
    return outlook.build_lagged_ensemble(
        daily.member_days(Inputs(spark, folder)["ensembles"])
    )


LAGGED_ENSEMBLE_SQL = with_ctes(
    """
    SELECT d.reach_id, d.issue_date, d.flow_date, count(DISTINCT m.issue_date) AS n_issues,
           count(*) AS n_values, avg(flow_cmd) AS flow_mean,
           quantile_cont(flow_cmd, 0.1) AS flow_p10, quantile_cont(flow_cmd, 0.5) AS flow_p50,
           quantile_cont(flow_cmd, 0.9) AS flow_p90
    FROM (SELECT DISTINCT reach_id, issue_date, flow_date FROM members) d
    JOIN members m ON m.reach_id = d.reach_id AND m.flow_date = d.flow_date
                  AND d.issue_date - m.issue_date BETWEEN 0 AND 2
    GROUP BY ALL""",
    members=DAILY_MEMBER_FLOWS_SQL,
)


def time_weighted_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume per member, accounting for uneven timesteps, gaps and partial days."""
    return outlook.compute_time_weighted_volumes(
        daily.get_complete_member_steps(Inputs(spark, folder)["ensembles"])
    )


TIME_WEIGHTED_DAILY_VOLUME_SQL = with_ctes(
    """
    SELECT reach_id, issue_date, flow_date, member, sum(b - a) / 3600 AS covered_hours,
           sum((b - a) * (q0 * (2 * t1 - a - b) + q1 * (a + b - 2 * t0)) / (t1 - t0) / 2)
               AS volume_m3
    FROM pieces WHERE b > a GROUP BY ALL""",
    points=f"""
        SELECT reach_id, issue_date, member, greatest(cms, 0) AS q0,
               (epoch_us(ts) - epoch_us(issue_date::TIMESTAMP)) / 1e6 AS t0
        FROM ({complete_member_values_sql()})""",
    segments="""
        SELECT *, lead(t0) OVER w AS t1, lead(q0) OVER w AS q1 FROM points
        WINDOW w AS (PARTITION BY reach_id, issue_date, member ORDER BY t0)""",
    pieces="""
        SELECT *, issue_date + n::INT AS flow_date, greatest(t0, n * 86400) AS a,
               least(t1, (n + 1) * 86400) AS b
        FROM (SELECT *, unnest(generate_series(floor(t0 / 86400)::INT, floor(t1 / 86400)::INT)) AS n
              FROM segments)""",
)


def high_res_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the high-resolution run's daily flow and its rank within the ensemble."""
    return outlook.compare_high_res_to_ensemble(Inputs(spark, folder)["ensembles"])


HIGH_RES_COMPARISON_SQL = f"""
SELECT reach_id, issue_date, flow_date, n_steps, high_res_cmd, count(member) AS n_members,
       avg(flow_cmd) AS ensemble_mean_cmd, count(*) FILTER (flow_cmd < high_res_cmd) AS n_below
FROM (SELECT reach_id, issue_date, ts::DATE AS flow_date, count(*) AS n_steps,
             86400 * avg(greatest(flows[52], 0)) AS high_res_cmd
      FROM ({CURRENT_ENSEMBLES_SQL}) WHERE NOT isnan(flows[52]) GROUP BY ALL)
LEFT JOIN ({DAILY_MEMBER_FLOWS_SQL}) USING (reach_id, issue_date, flow_date)
GROUP BY ALL"""


def approx_model_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of all forecast values per reach and lead day."""
    return outlook.estimate_model_climate(
        daily.get_complete_member_steps(Inputs(spark, folder)["ensembles"])
    )


def scenario_reduction(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each ensemble to its five most representative members, with weights."""
    return scenarios.reduce_scenarios(
        daily.member_days(Inputs(spark, folder)["ensembles"])
    )
