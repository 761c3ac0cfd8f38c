"""Queries that compare forecasts with each reach's historical simulation."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import daily, high_flow
from freshet.operators.history import get_valid_simulation
from freshet.plans.inputs import Inputs
from freshet.queries.daily import DAILY_FLOW_STATS_SQL, DAILY_MEMBER_FLOWS_SQL
from freshet.queries.history import SIMULATION_SQL
from freshet.queries.sql import with_ctes


def thresholds_sql(source_sql: str, key_col: str, value_col: str) -> str:
    """Build SQL for the nearest-rank 90th percentile of ``value_col`` per key."""
    return f"""
    SELECT {key_col}, min({value_col}) AS level_cms
    FROM (SELECT * FROM ({source_sql})
          QUALIFY 10 * count(*) OVER (PARTITION BY {key_col} ORDER BY {value_col})
                  >= 9 * count(*) OVER (PARTITION BY {key_col}))
    GROUP BY {key_col}"""


REACH_LEVELS_SQL = thresholds_sql(SIMULATION_SQL, "reach_id", "sim_cms")


def _compute_exceedance_probabilities(inputs: Inputs) -> DataFrame:
    simulation = get_valid_simulation(inputs["simulated"])
    return high_flow.compute_exceedance_probabilities(
        daily.member_days(inputs["ensembles"]), simulation
    )


HIGH_FLOW_DAYS_SQL = f"""
SELECT reach_id, issue_date, flow_date, level_cms, count(*) AS n_members,
       count(*) FILTER (flow_cmd > 86400 * level_cms) AS n_above,
       n_above / n_members AS probability, avg(greatest(flow_cmd - 86400 * level_cms, 0)) AS excess
FROM ({DAILY_MEMBER_FLOWS_SQL}) JOIN ({REACH_LEVELS_SQL}) USING (reach_id) GROUP BY 1, 2, 3, 4"""


def high_flow_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily fraction of members above the reach's historical high-flow threshold."""
    return _compute_exceedance_probabilities(Inputs(spark, folder)).drop("excess_m3")


HIGH_FLOW_PROBABILITY_SQL = f"SELECT * EXCLUDE (excess) FROM ({HIGH_FLOW_DAYS_SQL})"


def high_flow_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive days of likely high flow, with start, end and peak-probability dates."""
    return high_flow.find_episodes(
        _compute_exceedance_probabilities(Inputs(spark, folder))
    )


HIGH_FLOW_EPISODES_SQL = with_ctes(
    """
    SELECT h.reach_id, h.issue_date, s.flow_date AS start_date, max(h.flow_date) AS end_date,
           count(*)::INT AS n_days, max(h.probability) AS peak_probability,
           first(h.flow_date ORDER BY h.probability DESC, h.flow_date) AS peak_date,
           sum(h.excess) AS excess_m3
    FROM high h ASOF JOIN starts s
      ON s.reach_id = h.reach_id AND s.issue_date = h.issue_date AND h.flow_date >= s.flow_date
    GROUP BY 1, 2, 3""",
    high=f"SELECT * FROM ({HIGH_FLOW_DAYS_SQL}) WHERE probability >= 0.5",
    starts="""
        SELECT * FROM high h ANTI JOIN high b
          ON b.reach_id = h.reach_id AND b.issue_date = h.issue_date
         AND b.flow_date = h.flow_date - 1""",
)


def top_high_flow_reaches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five reaches per issue date by ratio of forecast peak to historical mean."""
    inputs = Inputs(spark, folder)
    simulation = get_valid_simulation(inputs["simulated"])
    return high_flow.rank_top_reaches(
        daily.compute_daily_stats(inputs["stats"]), simulation
    )


TOP_HIGH_FLOW_REACHES_SQL = f"""
SELECT issue_date,
       row_number() OVER (
           PARTITION BY issue_date ORDER BY peak_cmd / normal_cmd DESC, reach_id)::INT
           AS place,
       reach_id, peak_cmd, normal_cmd, peak_cmd / normal_cmd AS ratio
FROM (SELECT reach_id, issue_date, max(flow_mean) AS peak_cmd
      FROM ({DAILY_FLOW_STATS_SQL}) GROUP BY ALL)
JOIN (SELECT reach_id, 86400 * avg(greatest(sim_cms, 0)) AS normal_cmd
      FROM ({SIMULATION_SQL}) GROUP BY ALL) USING (reach_id)
WHERE normal_cmd > 0 QUALIFY place <= 5"""


def forecast_seasonal_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecast day's percentile rank against the same month in prior years."""
    inputs = Inputs(spark, folder)
    simulation = get_valid_simulation(inputs["simulated"])
    return high_flow.compute_seasonal_percentiles(
        daily.compute_daily_stats(inputs["stats"]), simulation
    )


FORECAST_SEASONAL_PERCENTILE_SQL = f"""
SELECT d.reach_id, issue_date, d.flow_date, flow_mean, count(cmd) AS n_days, avg(cmd) AS normal_cmd,
       avg(CASE WHEN cmd < flow_mean THEN 100 WHEN cmd = flow_mean THEN 50
                WHEN cmd > flow_mean THEN 0 END) AS season_pct
FROM ({DAILY_FLOW_STATS_SQL}) d
LEFT JOIN (SELECT *, 86400 * greatest(sim_cms, 0) AS cmd FROM ({SIMULATION_SQL})) s
  ON s.reach_id = d.reach_id AND month(s.flow_date) = month(d.flow_date)
 AND year(s.flow_date) < year(d.flow_date)
GROUP BY 1, 2, 3, 4"""


def return_period_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each reach's flood levels for return periods of 2 to 100 years."""
    return high_flow.return_period_flows(
        get_valid_simulation(Inputs(spark, folder)["simulated"])
    )


RETURN_PERIOD_FLOWS_SQL = f"""
SELECT reach_id, t AS return_years, count(*) AS n_years,
       avg(peak) - stddev_samp(peak) * sqrt(6) / pi() * (0.5772156649 + ln(ln(t / (t - 1))))
           AS flow_cms
FROM (SELECT reach_id, max(sim_cms) AS peak, unnest([2, 5, 10, 25, 50, 100]) AS t
      FROM ({SIMULATION_SQL}) GROUP BY reach_id, year(flow_date) HAVING count(*) >= 300)
GROUP BY reach_id, t HAVING count(*) >= 2"""


def flood_level_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecast's probability and first date of exceeding 2- to 100-year floods."""
    inputs = Inputs(spark, folder)
    levels = high_flow.return_period_flows(get_valid_simulation(inputs["simulated"]))
    return high_flow.compute_flood_probabilities(
        daily.member_days(inputs["ensembles"]), levels
    )


FLOOD_LEVEL_CHANCES_SQL = f"""
SELECT reach_id, issue_date, return_years, flow_cms AS level_cms,
       count(DISTINCT member) FILTER (flow_cmd > 86400 * flow_cms) / count(DISTINCT member)
           AS probability,
       min(flow_date) FILTER (flow_cmd > 86400 * flow_cms) AS first_date
FROM ({DAILY_MEMBER_FLOWS_SQL}) JOIN ({RETURN_PERIOD_FLOWS_SQL}) USING (reach_id) GROUP BY ALL"""
