"""Queries over gauge history and the provider's historical simulation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import gauges
from freshet.operators.history import find_file_conflicts
from freshet.plans import history
from freshet.plans.inputs import Inputs
from freshet.queries.sql import latest_load_sql, nan_as_null, with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL
from freshet.session import new_scratch_path

CURRENT_READINGS_SQL = latest_load_sql("observed_flows", "file_name, flow_date")
USABLE_READINGS_SQL = (
    f"SELECT * FROM ({CURRENT_READINGS_SQL}) WHERE NOT isnan(flow_cmd)"
)
SIMULATION_SQL = f"""
SELECT reach_id, flow_date, flow_cms AS sim_cms
FROM ({latest_load_sql("simulated_flows", "reach_id, flow_date")}) WHERE NOT isnan(flow_cms)"""


def match_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's history file for bias correction and its count of matching files."""
    return Inputs(spark, folder).gauges.select("station_id", "file_name", "n_files")


MATCH_HISTORY_FILES_SQL = f"""
SELECT station_id, min(file_name) AS file_name, count(file_name) AS n_files
FROM ({RESOLVE_STATION_REACHES_SQL})
LEFT JOIN (SELECT DISTINCT file_name FROM observed_flows)
  ON starts_with(file_name, station_id)
 AND ends_with(substr(file_name, length(station_id) + 1), 'FLOW_cmd.csv')
GROUP BY station_id"""

OBSERVED_DAYS_SQL = f"""
SELECT station_id, flow_date, reach_id, flow_cmd AS obs_cmd, flow_cmd / 86400 AS obs_cms, sim_cms
FROM ({RESOLVE_STATION_REACHES_SQL})
JOIN ({MATCH_HISTORY_FILES_SQL}) USING (station_id)
JOIN ({USABLE_READINGS_SQL}) USING (file_name)
LEFT JOIN ({SIMULATION_SQL}) USING (reach_id, flow_date)"""


def history_file_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find stations matched to another station's history file by an ID prefix collision."""
    inputs = Inputs(spark, folder)
    id_dfs = (
        inputs[name].select("station_id")
        for name in ("requested", "registry", "catalogue")
    )
    return find_file_conflicts(inputs.gauges, reduce(DataFrame.union, id_dfs))


HISTORY_FILE_CONFLICTS_SQL = f"""
SELECT m.station_id, file_name, n_files, arg_max(k.station_id, length(k.station_id)) AS owner_id
FROM ({MATCH_HISTORY_FILES_SQL}) m
JOIN (SELECT station_id FROM requested_stations UNION SELECT station_id FROM station_registry
      UNION SELECT station_id FROM station_meta) k
  ON starts_with(left(file_name, -12), k.station_id) AND length(k.station_id) > length(m.station_id)
GROUP BY ALL"""


def monthly_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gauge history after upserting each monthly download into a new table."""
    observed = Inputs(spark, folder)["observed"]
    return history.refresh_history(observed, new_scratch_path(spark, "history"))


MONTHLY_HISTORY_REFRESH_SQL = f"""
SELECT file_name, flow_date, {nan_as_null("flow_cmd")} AS flow_cmd, loaded_at,
       first_loaded_at, n_loads
FROM ({CURRENT_READINGS_SQL})
JOIN (SELECT file_name, flow_date, min(loaded_at) AS first_loaded_at,
             count(DISTINCT loaded_at) AS n_loads
      FROM observed_flows GROUP BY ALL) USING (file_name, flow_date)"""


def simulation_cache_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return a new simulation cache built by an insert-only merge of each monthly download."""
    simulated = Inputs(spark, folder)["simulated"]
    return history.sync_simulation_cache(simulated, new_scratch_path(spark, "cache"))


SIMULATION_CACHE_SYNC_SQL = f"""
SELECT reach_id, flow_date, {nan_as_null("flow_cms")} AS flow_cms, loaded_at AS cached_at
FROM simulated_flows
QUALIFY row_number() OVER (PARTITION BY reach_id, flow_date ORDER BY loaded_at) = 1"""


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each file's date range, gaps and months with enough data to fit a curve."""
    return gauges.compute_coverage(Inputs(spark, folder)["observed"])


HISTORY_COVERAGE_SQL = with_ctes(
    """
    SELECT file_name, n_days, n_rows - n_days AS n_missing, first_date, last_date,
           (SELECT count(*) FROM gaps g WHERE g.file_name = f.file_name AND gap > 0) AS n_gaps,
           (SELECT coalesce(max(gap), 0)::INT FROM gaps g WHERE g.file_name = f.file_name)
               AS longest_gap,
           (SELECT count(*) FROM months m WHERE m.file_name = f.file_name) AS months_ready
    FROM files f""",
    usable=USABLE_READINGS_SQL,
    files=f"""
        SELECT c.file_name, count(*) AS n_rows, count(u.flow_date) AS n_days,
               min(u.flow_date) AS first_date, max(u.flow_date) AS last_date
        FROM ({CURRENT_READINGS_SQL}) c
        LEFT JOIN usable u ON u.file_name = c.file_name AND u.flow_date = c.flow_date GROUP BY 1""",
    gaps="""
        SELECT file_name,
               flow_date - lag(flow_date) OVER (PARTITION BY file_name ORDER BY flow_date) - 1
                   AS gap
        FROM usable""",
    months="""
        SELECT file_name FROM usable GROUP BY file_name, month(flow_date) HAVING count(*) >= 30""",
)


def history_suspect_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find gauge readings that suggest reverse flow, a spike or a stuck sensor."""
    return gauges.find_suspect_values(Inputs(spark, folder)["observed"])


HISTORY_SUSPECT_VALUES_SQL = with_ctes(
    """
    SELECT u.file_name, u.flow_date, u.flow_cmd,
           CASE WHEN u.flow_cmd < 0 THEN 'negative'
                WHEN b.flow_cmd > 0 AND a.flow_cmd > 0
                 AND u.flow_cmd > 10 * greatest(b.flow_cmd, a.flow_cmd) THEN 'spike'
                WHEN s.flow_date IS NOT NULL THEN 'stuck' END AS reason
    FROM usable u
    LEFT JOIN usable b ON b.file_name = u.file_name AND b.flow_date = u.flow_date - 1
    LEFT JOIN usable a ON a.file_name = u.file_name AND a.flow_date = u.flow_date + 1
    LEFT JOIN stuck s ON s.file_name = u.file_name AND s.flow_date = u.flow_date
    WHERE reason IS NOT NULL""",
    usable=USABLE_READINGS_SQL,
    flat_weeks="""
        SELECT file_name, flow_date FROM usable
        WINDOW week AS (PARTITION BY file_name ORDER BY flow_date
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING)
        QUALIFY flow_cmd > 0 AND count(*) OVER week = 7
            AND min(flow_cmd) OVER week = max(flow_cmd) OVER week""",
    stuck="""
        SELECT DISTINCT file_name, flow_date + unnest(range(7))::INT AS flow_date
        FROM flat_weeks""",
)


def history_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return a continuous daily series per gauge, interpolating gaps of up to seven days."""
    return gauges.fill_gaps(Inputs(spark, folder)["observed"])


HISTORY_GAP_FILL_SQL = with_ctes(
    """
    SELECT c.file_name, c.flow_date,
           CASE WHEN a.flow_date = b.flow_date THEN b.flow_cmd
                WHEN a.flow_date - b.flow_date <= 8
                THEN b.flow_cmd + (a.flow_cmd - b.flow_cmd) * (c.flow_date - b.flow_date)
                                  / (a.flow_date - b.flow_date) END AS flow_cmd,
           CASE WHEN a.flow_date = b.flow_date THEN 'observed'
                WHEN a.flow_date - b.flow_date <= 8 THEN 'interpolated' ELSE 'gap' END AS source
    FROM calendar c
    ASOF JOIN usable b ON b.file_name = c.file_name AND c.flow_date >= b.flow_date
    ASOF JOIN usable a ON a.file_name = c.file_name AND c.flow_date <= a.flow_date""",
    usable=USABLE_READINGS_SQL,
    calendar="""
        SELECT file_name,
               min(flow_date) + unnest(range(max(flow_date) - min(flow_date) + 1))::INT AS flow_date
        FROM usable GROUP BY file_name""",
)


def approx_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of gauge files and gauge days per month, per year and overall."""
    return gauges.estimate_coverage(Inputs(spark, folder)["observed"])
