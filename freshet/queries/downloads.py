"""Data quality queries for downloaded forecasts."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import downloads
from freshet.plans.inputs import Inputs
from freshet.queries.daily import (
    CURRENT_ENSEMBLES_SQL,
    DAILY_FLOW_STATS_SQL,
    DAILY_MEMBER_FLOWS_SQL,
    ENSEMBLE_STEP_STATS_SQL,
    daily_stats_sql,
    complete_stats_sql,
    complete_member_values_sql,
)
from freshet.queries.sql import latest_load_sql, nan_as_null, with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL


def day_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find forecasts whose members and statistics cover different dates."""
    inputs = Inputs(spark, folder)
    coverage = downloads.compute_forecast_coverage(inputs["ensembles"], inputs["stats"])
    return downloads.find_day_mismatches(coverage)


DAY_MISMATCHES_SQL = f"""
SELECT reach_id, issue_date, count(m) AS n_member_days, count(s) AS n_stat_days,
       coalesce(list(flow_date ORDER BY flow_date) FILTER (s IS NULL), []) AS only_members,
       coalesce(list(flow_date ORDER BY flow_date) FILTER (m IS NULL), []) AS only_stats,
       count(m) = count(s) AS same_count
FROM (SELECT DISTINCT reach_id, issue_date, flow_date, 1 AS m FROM ({DAILY_MEMBER_FLOWS_SQL}))
FULL JOIN (SELECT reach_id, issue_date, flow_date, 1 AS s FROM ({DAILY_FLOW_STATS_SQL}))
     USING (reach_id, issue_date, flow_date)
GROUP BY reach_id, issue_date HAVING bool_or(m IS NULL OR s IS NULL)"""


def forecast_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count retained timesteps, missing timesteps and clipped values per ensemble forecast."""
    return downloads.compute_completeness(Inputs(spark, folder)["ensembles"])


FORECAST_COMPLETENESS_SQL = with_ctes(
    """
    SELECT reach_id, issue_date, n_rows, n_loads, n_steps, coalesce(n_kept, 0) AS n_kept,
           85 - coalesce(n_expected, 0) AS n_lacking, coalesce(n_negative, 0) AS n_negative,
           has_high_res
    FROM loaded JOIN fine USING (reach_id, issue_date)
    LEFT JOIN kept USING (reach_id, issue_date)""",
    loaded="""
        SELECT reach_id, issue_date, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_loads,
               count(DISTINCT ts) AS n_steps
        FROM ensemble_raw GROUP BY ALL""",
    fine=f"""
        SELECT reach_id, issue_date, count({nan_as_null("flows[52]")}) > 0 AS has_high_res
        FROM ({CURRENT_ENSEMBLES_SQL}) GROUP BY ALL""",
    kept=f"""
        SELECT reach_id, issue_date, count(DISTINCT ts) AS n_kept,
               count(DISTINCT ts) FILTER (hours BETWEEN 0 AND 144 AND hours % 3 = 0
                                       OR hours BETWEEN 150 AND 360 AND hours % 6 = 0)
                   AS n_expected,
               count(*) FILTER (cms < 0) AS n_negative
        FROM (SELECT *, (epoch_us(ts) - epoch_us(issue_date::TIMESTAMP)) / 3600e6 AS hours
              FROM ({complete_member_values_sql()}))
        GROUP BY ALL""",
)


def stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the provider's statistics with those derived from the ensemble members."""
    inputs = Inputs(spark, folder)
    return downloads.reconcile_stats(inputs["ensembles"], inputs["stats"])


STATS_RECONCILIATION_SQL = with_ctes(
    """
    SELECT reach_id, issue_date,
           count(DISTINCT ts) FILTER (ours IS NOT NULL AND theirs IS NOT NULL) AS n_compared,
           count(DISTINCT ts) FILTER (theirs IS NULL) AS n_only_members,
           count(DISTINCT ts) FILTER (ours IS NULL) AS n_only_stats,
           count(DISTINCT ts) FILTER (abs(ours - theirs) > 0.001 + 0.01 * abs(theirs))
               AS n_disagreeing,
           max(abs(ours - theirs)) AS max_abs_diff
    FROM derived FULL JOIN provided USING (reach_id, issue_date, ts, statistic) GROUP BY ALL""",
    derived=f"""
        UNPIVOT ({ENSEMBLE_STEP_STATS_SQL}) ON flow_max, flow_p75, flow_avg, flow_p25, flow_min
        INTO NAME statistic VALUE ours""",
    provided=f"""
        UNPIVOT ({complete_stats_sql()}) ON flow_max, flow_p75, flow_avg, flow_p25, flow_min
        INTO NAME statistic VALUE theirs""",
)


def resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each re-sent ensemble forecast with its previous download."""
    return downloads.diff_resent_forecasts(Inputs(spark, folder)["ensembles"])


RESEND_CHANGES_SQL = with_ctes(
    """
    SELECT reach_id, issue_date, loaded_at, previous_loaded_at, count(DISTINCT ts) AS n_shared,
           n - n_shared AS n_added, previous_n - n_shared AS n_absent,
           count(DISTINCT ts) FILTER (was IS DISTINCT FROM now) AS n_changed,
           max(abs(now - was)) AS max_abs_change
    FROM pairs LEFT JOIN compared USING (reach_id, issue_date, loaded_at)
    GROUP BY reach_id, issue_date, loaded_at, previous_loaded_at, n, previous_n""",
    steps="SELECT DISTINCT ON (reach_id, issue_date, loaded_at, ts) * FROM ensemble_raw",
    pairs="""
        SELECT reach_id, issue_date, loaded_at, count(*) AS n,
               lag(loaded_at) OVER w AS previous_loaded_at, lag(count(*)) OVER w AS previous_n
        FROM steps GROUP BY reach_id, issue_date, loaded_at
        WINDOW w AS (PARTITION BY reach_id, issue_date ORDER BY loaded_at)
        QUALIFY previous_loaded_at IS NOT NULL""",
    compared=f"""
        SELECT * REPLACE ({nan_as_null("was")} AS was, {nan_as_null("now")} AS now)
        FROM (SELECT b.reach_id, b.issue_date, b.loaded_at, b.ts,
                     unnest(list_append(a.flows, NULL)) AS was, unnest(b.flows) AS now
              FROM pairs JOIN steps b USING (reach_id, issue_date, loaded_at)
              JOIN steps a ON a.reach_id = b.reach_id AND a.issue_date = b.issue_date
                          AND a.loaded_at = previous_loaded_at AND a.ts = b.ts)""",
)


def refetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """List missing or unusable downloads to refetch, deduplicated across a reach's stations."""
    inputs = Inputs(spark, folder)
    coverage = downloads.compute_forecast_coverage(inputs["ensembles"], inputs["stats"])
    return downloads.build_refetch_list(coverage, inputs.stations)


REFETCH_LIST_SQL = with_ctes(
    """
    SELECT reach_id, issue_date, product,
           CASE WHEN seen THEN 'unusable' ELSE 'absent' END AS reason, n_stations
    FROM (SELECT *, unnest(['ensembles', 'stats']) AS product FROM due)
    ANTI JOIN usable USING (reach_id, issue_date, product)
    LEFT JOIN loaded USING (reach_id, issue_date, product)""",
    loaded="""
        SELECT reach_id, issue_date, 'ensembles' AS product, true AS seen FROM ensemble_raw
        UNION SELECT reach_id, issue_date, 'stats', true FROM stats_raw""",
    usable=f"""
        SELECT reach_id, issue_date, 'ensembles' AS product FROM ({DAILY_MEMBER_FLOWS_SQL})
        UNION SELECT reach_id, issue_date, 'stats' FROM ({DAILY_FLOW_STATS_SQL})""",
    spans=f"""
        SELECT reach_id, count(DISTINCT station_id) AS n_stations,
               coalesce(min(issue_date), (SELECT max(issue_date) FROM loaded)) AS since,
               coalesce(max(issue_date), (SELECT max(issue_date) FROM loaded)) AS till
        FROM ({RESOLVE_STATION_REACHES_SQL}) LEFT JOIN loaded USING (reach_id) GROUP BY reach_id""",
    due="""
        SELECT reach_id, n_stations, since + unnest(range(till - since + 1))::INT AS issue_date
        FROM spans""",
)


def daily_stats_as_issued(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily statistics as of the end of each issue date with their latest values."""
    return downloads.compare_issued_and_latest_stats(Inputs(spark, folder)["stats"])


DAILY_STATS_AS_ISSUED_SQL = with_ctes(
    """
    SELECT reach_id, issue_date, flow_date, i.flow_mean AS issued_mean, i.flow_max AS issued_max,
           f.flow_mean AS final_mean, f.flow_max AS final_max, loaded_later
    FROM issued i FULL JOIN latest f USING (reach_id, issue_date, flow_date)
    JOIN loads USING (reach_id, issue_date, flow_date)""",
    on_time="SELECT * FROM stats_raw WHERE loaded_at < issue_date + INTERVAL 1 DAY",
    issued=daily_stats_sql(latest_load_sql("on_time", "reach_id, issue_date, ts")),
    latest=DAILY_FLOW_STATS_SQL,
    loads="""
        SELECT reach_id, issue_date, ts::DATE AS flow_date,
               max(loaded_at) >= issue_date + INTERVAL 1 DAY AS loaded_later
        FROM stats_raw GROUP BY 1, 2, 3""",
)
