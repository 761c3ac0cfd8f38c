"""Queries that clean sub-daily forecasts and aggregate them by day."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import daily
from freshet.plans.inputs import Inputs
from freshet.queries.sql import latest_load_sql

CURRENT_ENSEMBLES_SQL = latest_load_sql("ensemble_raw", "reach_id, issue_date, ts")
CURRENT_STATS_SQL = latest_load_sql("stats_raw", "reach_id, issue_date, ts")


def complete_member_values_sql(
    steps_sql: str = CURRENT_ENSEMBLES_SQL, key_col: str = "reach_id"
) -> str:
    """Build SQL that explodes complete timesteps into one row per member, excluding member 52."""
    return f"""
    SELECT * FROM (
        SELECT {key_col}, issue_date, ts, ts::DATE AS flow_date,
               generate_subscripts(flows, 1)::INT AS member, unnest(flows) AS cms
        FROM ({steps_sql}))
    WHERE member <> 52
    QUALIFY bool_and(coalesce(NOT isnan(cms), false)) OVER (PARTITION BY {key_col}, issue_date, ts)"""


def complete_stats_sql(steps_sql: str = CURRENT_STATS_SQL) -> str:
    """Build SQL that selects timesteps with all five statistics present."""
    return f"""
    SELECT *, ts::DATE AS flow_date FROM ({steps_sql})
    WHERE NOT isnan(flow_max) AND NOT isnan(flow_p75) AND NOT isnan(flow_avg)
      AND NOT isnan(flow_p25) AND NOT isnan(flow_min)"""


def daily_members_sql(
    steps_sql: str = CURRENT_ENSEMBLES_SQL, key_col: str = "reach_id"
) -> str:
    """Build SQL that aggregates timesteps into daily flow per member, in m3/d."""
    return f"""
    SELECT {key_col}, issue_date, flow_date, member, (flow_date - issue_date)::INT AS lead_days,
           86400 * avg(greatest(cms, 0)) AS flow_cmd
    FROM ({complete_member_values_sql(steps_sql, key_col)}) GROUP BY ALL"""


def daily_stats_sql(
    steps_sql: str = CURRENT_STATS_SQL, key_col: str = "reach_id"
) -> str:
    """Build SQL that aggregates timesteps into daily statistics, in m3/d."""
    return f"""
    SELECT {key_col}, issue_date, flow_date, (flow_date - issue_date)::INT AS lead_days,
           count(*) AS n_steps,
           86400 * max(greatest(k.flow_max, 0)) AS flow_max,
           86400 * avg(greatest(k.flow_p75, 0)) AS flow_p75,
           86400 * sum(greatest(k.flow_avg, 0)) AS flow_avg,
           86400 * avg(greatest(k.flow_p25, 0)) AS flow_p25,
           86400 * min(greatest(k.flow_min, 0)) AS flow_min,
           86400 * avg(greatest(k.flow_avg, 0)) AS flow_mean
    FROM ({complete_stats_sql(steps_sql)}) k GROUP BY ALL"""


def complete_ensemble_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned ensemble timesteps in m3/s, for models with sub-daily resolution."""
    return daily.get_complete_member_steps(Inputs(spark, folder)["ensembles"])


COMPLETE_ENSEMBLE_STEPS_SQL = f"""
SELECT reach_id, issue_date, ts, list(cms ORDER BY member) AS members
FROM ({complete_member_values_sql()}) GROUP BY ALL"""


def complete_stat_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned sub-daily statistics in m3/s."""
    return daily.get_complete_stat_steps(Inputs(spark, folder)["stats"])


COMPLETE_STAT_STEPS_SQL = (
    f"SELECT * EXCLUDE (high_res, loaded_at, flow_date) FROM ({complete_stats_sql()})"
)


def daily_member_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each member's daily flow in m3/d for every reach and issue date."""
    return daily.compute_daily_member_flows(Inputs(spark, folder)["ensembles"])


DAILY_MEMBER_FLOWS_SQL = daily_members_sql()


def daily_flow_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the provider's statistics by day, in m3/d.

    ``flow_avg`` sums the timestep averages, while ``flow_mean`` is the true daily mean.
    """
    return daily.compute_daily_stats(Inputs(spark, folder)["stats"])


DAILY_FLOW_STATS_SQL = daily_stats_sql()


def ensemble_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five summary statistics across members for each timestep, in m3/s."""
    return daily.derive_step_stats(Inputs(spark, folder)["ensembles"])


ENSEMBLE_STEP_STATS_SQL = f"""
SELECT reach_id, issue_date, ts, count(*)::INT AS n_members, max(cms) AS flow_max,
       quantile_cont(cms, 0.75) AS flow_p75, avg(cms) AS flow_avg,
       quantile_cont(cms, 0.25) AS flow_p25, min(cms) AS flow_min
FROM ({complete_member_values_sql()}) GROUP BY ALL"""
