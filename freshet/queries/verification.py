"""Queries that evaluate the simulation, forecasts and bias correction against gauge data."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import bias, high_flow, verification
from freshet.plans.inputs import Inputs
from freshet.queries.bias import STATION_SIMULATION_SQL, knots_sql, quantile_mapping_sql
from freshet.queries.daily import (
    DAILY_FLOW_STATS_SQL,
    DAILY_MEMBER_FLOWS_SQL,
    complete_stats_sql,
)
from freshet.queries.high_flow import HIGH_FLOW_PROBABILITY_SQL, thresholds_sql
from freshet.queries.history import OBSERVED_DAYS_SQL
from freshet.queries.sql import with_ctes

PAIRED_DAYS_SQL = f"SELECT * FROM ({OBSERVED_DAYS_SQL}) WHERE sim_cms IS NOT NULL"
MEMBER_CASES_SQL = f"""
SELECT * FROM ({OBSERVED_DAYS_SQL}) JOIN ({DAILY_MEMBER_FLOWS_SQL}) USING (reach_id, flow_date)"""


def flow_duration_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's observed and simulated flow-duration curves."""
    return verification.compute_flow_duration_curves(Inputs(spark, folder).history)


FLOW_DURATION_CURVES_SQL = f"""
SELECT station_id, unnest([99, 95, 90, 75, 50, 25, 10, 5, 1]) AS exceedance_pct, count(*) AS n_days,
       unnest(quantile_cont(obs_cms, [.01, .05, .1, .25, .5, .75, .9, .95, .99])) AS obs_cms,
       unnest(quantile_cont(sim_cms, [.01, .05, .1, .25, .5, .75, .9, .95, .99])) AS sim_cms
FROM ({PAIRED_DAYS_SQL}) GROUP BY station_id"""


def simulation_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Score the provider's simulation against each station's gauge observations."""
    return verification.compute_simulation_skill(Inputs(spark, folder).history)


SIMULATION_SKILL_SQL = f"""
SELECT station_id, count(*) AS n_days, avg(obs_cms) AS obs_mean, avg(sim_cms) AS sim_mean,
       sqrt(avg((sim_cms - obs_cms) ** 2)) AS rmse,
       CASE WHEN count(DISTINCT obs_cms) > 1 AND count(DISTINCT sim_cms) > 1
            THEN corr(obs_cms, sim_cms) END AS correlation,
       CASE WHEN count(DISTINCT obs_cms) > 1
            THEN 1 - sum((sim_cms - obs_cms) ** 2) / sum((obs_cms - centre) ** 2) END AS nse
FROM (SELECT *, avg(obs_cms) OVER (PARTITION BY station_id) AS centre FROM ({PAIRED_DAYS_SQL}))
GROUP BY station_id"""


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forecast errors per station and lead day, alongside a persistence baseline."""
    inputs = Inputs(spark, folder)
    return verification.compute_error_by_lead(
        inputs.stat_days, inputs.observations, inputs.stations
    )


FORECAST_ERROR_BY_LEAD_SQL = with_ctes(
    f"""
    SELECT o.station_id, lead_days, count(*) AS n_cases, avg(flow_mean - o.obs_cmd) AS mean_error,
           avg(abs(flow_mean - o.obs_cmd)) AS mae, sqrt(avg((flow_mean - o.obs_cmd) ** 2)) AS rmse,
           count(*) FILTER (o.obs_cmd BETWEEN flow_min AND flow_max) AS n_in_range,
           avg(abs(p.obs_cmd - o.obs_cmd)) AS persistence_mae
    FROM seen o JOIN ({DAILY_FLOW_STATS_SQL}) USING (reach_id, flow_date)
    ASOF LEFT JOIN seen p ON p.station_id = o.station_id AND issue_date > p.flow_date
    GROUP BY 1, 2""",
    seen=OBSERVED_DAYS_SQL,
)


def ensemble_crps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the continuous ranked probability score, RMSE and spread per station and lead day."""
    inputs = Inputs(spark, folder)
    return verification.ensemble_crps(
        inputs.member_days, inputs.observations, inputs.stations
    )


ENSEMBLE_CRPS_SQL = f"""
SELECT station_id, lead_days, count(*) AS n_cases,
       avg(miss - list_avg(list_transform(
               flows, lambda a: list_avg(list_transform(flows, lambda b: abs(a - b))))) / 2)
           AS crps,
       sqrt(avg(off ** 2)) AS rmse, sqrt(avg(variance)) AS spread
FROM (SELECT station_id, issue_date, lead_days, list(flow_cmd) AS flows,
             avg(abs(flow_cmd - obs_cmd)) AS miss, avg(flow_cmd - obs_cmd) AS off,
             var_pop(flow_cmd) AS variance
      FROM ({MEMBER_CASES_SQL}) GROUP BY ALL)
GROUP BY ALL"""


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histogram of observation ranks among ensemble members, per lead day."""
    inputs = Inputs(spark, folder)
    return verification.compute_rank_histogram(
        inputs.member_days, inputs.observations, inputs.stations
    )


RANK_HISTOGRAM_SQL = with_ctes(
    """
    SELECT lead_days, n_members, obs_rank, count(station_id) AS n_cases
    FROM (SELECT DISTINCT lead_days, n_members, unnest(range(n_members + 1))::INT AS obs_rank
          FROM ranked)
    LEFT JOIN ranked USING (lead_days, n_members, obs_rank) GROUP BY ALL""",
    ranked=f"""
        SELECT station_id, issue_date, lead_days, count(*)::INT AS n_members,
               (count(*) FILTER (flow_cmd < obs_cmd)
                + count(*) FILTER (flow_cmd = obs_cmd) // 2)::INT AS obs_rank
        FROM ({MEMBER_CASES_SQL}) GROUP BY ALL""",
)


def high_flow_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecast high-flow probabilities with observed frequencies."""
    inputs = Inputs(spark, folder)
    probabilities = high_flow.compute_exceedance_probabilities(
        inputs.member_days, inputs.simulation
    )
    return verification.compute_high_flow_reliability(
        probabilities, inputs.observations
    )


HIGH_FLOW_RELIABILITY_SQL = with_ctes(
    f"""
    SELECT (flow_date - issue_date)::INT AS lead_days,
           least(10 * n_above // n_members, 9)::INT AS chance_bin, count(*) AS n_cases,
           count(*) FILTER (obs_cms > l.level_cms) AS n_high, avg(probability) AS mean_probability,
           avg((probability - (obs_cms > l.level_cms)::INT) ** 2) AS brier
    FROM seen JOIN station_levels l USING (station_id)
    JOIN ({HIGH_FLOW_PROBABILITY_SQL}) USING (reach_id, flow_date) GROUP BY 1, 2""",
    seen=OBSERVED_DAYS_SQL,
    station_levels=thresholds_sql("SELECT * FROM seen", "station_id", "obs_cms"),
)


def correction_benefit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare raw and corrected error per station, fitting curves on data before the first issue."""
    inputs = Inputs(spark, folder)
    (first_issue,) = inputs["stats"].selectExpr("min(issue_date)").first()
    training_data = (
        df.filter(df["flow_date"] < first_issue)
        for df in (inputs.observations, inputs.simulation)
    )
    curves = bias.fit_curves(*training_data, inputs.stations)
    return verification.evaluate_bias_correction(
        inputs.served("stats"), inputs.observations, inputs.stations, curves
    )


_BEFORE_FORECASTS = "WHERE flow_date < (SELECT min(issue_date) FROM stats_raw)"

CORRECTION_BENEFIT_SQL = with_ctes(
    """
    SELECT station_id, count(*) AS n_cases, count(*) FILTER (bias_corrected) AS n_corrected,
           avg(abs(raw - obs_cmd)) AS mae_raw, avg(abs(corrected - obs_cmd)) AS mae_corrected
    FROM (SELECT station_id, issue_date, flow_date, obs_cmd, bias_corrected,
                 86400 * avg(greatest(cms, 0)) AS raw, 86400 * avg(greatest(mapped, 0)) AS corrected
          FROM steps GROUP BY ALL)
    GROUP BY station_id""",
    seen=OBSERVED_DAYS_SQL,
    steps=quantile_mapping_sql(
        f"""SELECT station_id, issue_date, flow_date, obs_cmd, flow_avg AS cms
            FROM seen JOIN ({complete_stats_sql()}) USING (reach_id, flow_date)""",
        knots_sql(
            f"SELECT * FROM seen {_BEFORE_FORECASTS}",
            f"SELECT * FROM ({STATION_SIMULATION_SQL}) {_BEFORE_FORECASTS}",
        ),
    ),
)


def bias_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the bias correction with leave-one-year-out cross-validation."""
    inputs = Inputs(spark, folder)
    return verification.cross_validate_curves(
        inputs.history, inputs.simulation, inputs.stations
    )


_OTHER_YEARS = "JOIN folds USING (station_id) WHERE year(flow_date) <> held_out_year"

BIAS_CROSS_VALIDATION_SQL = with_ctes(
    """
    SELECT station_id, held_out_year, count(*) AS n_days,
           count(*) FILTER (bias_corrected) AS n_corrected, avg(abs(cms - truth)) AS mae_raw,
           avg(abs(mapped - truth)) AS mae_corrected
    FROM scored GROUP BY ALL""",
    seen=OBSERVED_DAYS_SQL,
    tested="""
        SELECT station_id, year(flow_date)::INT AS held_out_year, flow_date, sim_cms AS cms,
               obs_cms AS truth
        FROM seen WHERE sim_cms IS NOT NULL""",
    folds="SELECT DISTINCT station_id, held_out_year FROM tested",
    scored=quantile_mapping_sql(
        "SELECT * FROM tested",
        knots_sql(
            f"SELECT * FROM seen {_OTHER_YEARS}",
            f"SELECT * FROM ({STATION_SIMULATION_SQL}) {_OTHER_YEARS}",
            "station_id, held_out_year",
        ),
        "station_id, held_out_year",
    ),
)


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of member errors across all stations, per lead day."""
    inputs = Inputs(spark, folder)
    return verification.estimate_error_quantiles(
        inputs.member_days, inputs.observations, inputs.stations
    )
