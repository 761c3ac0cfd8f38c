"""Queries that fit and apply models, with observations joined in for comparison."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.dates import date_literal
from freshet.learning import regimes, regional, relation, station_fits, ungauged
from freshet.learning.postprocessing import GaugeForecaster, summarise_members
from freshet.operators.history import get_valid_simulation
from freshet.operators.stations import get_station_positions
from freshet.plans.inputs import Inputs
from freshet.queries.daily import DAILY_FLOW_STATS_SQL
from freshet.queries.sql import with_ctes
from freshet.queries.stations import RESOLVE_STATION_REACHES_SQL
from freshet.queries.verification import PAIRED_DAYS_SQL
from freshet.schemas import STATION_DAY_KEY
from freshet.session import materialize, new_scratch_path

# Forecast models train on days before this cutoff and score forecasts issued on or after it.
TRAINING_CUT = dt.date(2024, 3, 1)
HELD_OUT_YEAR = 2023


def robust_bias_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law from simulated to observed flow per station, robust to gauge spikes."""
    return station_fits.fit_power_laws(Inputs(spark, folder).history)


def running_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct each forecast using its station's recent model error."""
    inputs = Inputs(spark, folder)
    return station_fits.correct_by_running_bias(
        inputs.stat_days, inputs.stations, inputs.history
    )


RUNNING_BIAS_CORRECTION_SQL = with_ctes(
    """
    SELECT station_id, issue_date, flow_date, bias_cms,
           greatest(flow_mean - 86400 * coalesce(bias_cms, 0), 0) AS corrected_cmd
    FROM forecasts LEFT JOIN biases USING (station_id, issue_date)""",
    forecasts=f"""
        SELECT * FROM ({RESOLVE_STATION_REACHES_SQL})
        JOIN ({DAILY_FLOW_STATS_SQL}) USING (reach_id)""",
    aged=f"""
        SELECT station_id, issue_date, sim_cms - obs_cms AS miss,
               row_number() OVER (w ORDER BY flow_date DESC) AS age, count(*) OVER w AS oldest
        FROM (SELECT DISTINCT station_id, issue_date FROM forecasts)
        JOIN ({PAIRED_DAYS_SQL}) USING (station_id) WHERE flow_date < issue_date
        WINDOW w AS (PARTITION BY station_id, issue_date)""",
    biases="""
        SELECT station_id, issue_date,
               sum(miss * 0.9 ** (age - 1) * CASE WHEN age = oldest THEN 1 ELSE 0.1 END) AS bias_cms
        FROM aged GROUP BY ALL""",
)


def flow_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group reaches into four clusters by the seasonal pattern of their simulated flow."""
    simulation = get_valid_simulation(Inputs(spark, folder)["simulated"])
    return regimes.cluster_regimes(simulation, new_scratch_path(spark, "regimes"))


class _Backtest:
    """A forecaster trained before a cutoff date, with later forecasts and observations to test on."""

    def __init__(self, inputs: Inputs, forecasts: DataFrame, cut: dt.date):
        forecasts = materialize(forecasts)
        self._observations = materialize(inputs.observations)
        self.forecaster = GaugeForecaster(
            inputs.spark, new_scratch_path(inputs.spark, "model")
        )
        self.cases = self.forecaster.train(
            forecasts, self._observations, inputs.simulation, cut
        )
        self.upcoming = forecasts.filter(f"issue_date >= {date_literal(cut)}")

    def beside_observations(self, predictions: DataFrame, *columns: str) -> DataFrame:
        """Left join predictions to gauge observations and select the key plus ``columns``."""
        joined = predictions.join(
            self._observations, ["station_id", "flow_date"], "left"
        )
        return joined.selectExpr(*STATION_DAY_KEY, *columns)


def learned_forecast_correction(
    spark: SparkSession, folder: str, cut: dt.date = TRAINING_CUT
) -> DataFrame:
    """Predict each station's observed daily flow from forecasts issued on or after the cutoff."""
    inputs = Inputs(spark, folder)
    backtest = _Backtest(inputs, inputs.stat_days, cut)
    predictions = backtest.forecaster.predict(backtest.upcoming)
    return backtest.beside_observations(
        predictions, "raw_cms", "obs_cms", "predicted_cms"
    )


def learned_flow_intervals(
    spark: SparkSession, folder: str, cut: dt.date = TRAINING_CUT
) -> DataFrame:
    """Compute 80% prediction intervals for each station's observed daily flow."""
    inputs = Inputs(spark, folder)
    backtest = _Backtest(inputs, inputs.stat_days, cut)
    backtest.forecaster.train_intervals(backtest.cases)
    intervals = backtest.forecaster.predict_intervals(backtest.upcoming)
    return backtest.beside_observations(intervals, "obs_cms", "low_cms", "high_cms")


def learned_high_flow_probability(
    spark: SparkSession, folder: str, cut: dt.date = TRAINING_CUT
) -> DataFrame:
    """Predict the calibrated probability of high flow at each station's gauge."""
    inputs = Inputs(spark, folder)
    backtest = _Backtest(inputs, summarise_members(inputs.member_days), cut)
    backtest.forecaster.train_high_flow(backtest.cases)
    probabilities = backtest.forecaster.predict_high_flow(backtest.upcoming)
    return backtest.beside_observations(
        probabilities, "level_cms", "obs_cms > level_cms AS was_high", "probability"
    )


def learned_history_extension(
    spark: SparkSession, folder: str, held_out_year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Extend each gauge record over the full simulation period, holding out one year."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "extension")
    return relation.extend_history(
        inputs.observations,
        inputs.simulation,
        inputs.stations,
        output_path,
        held_out_year,
    )


def learned_ungauged_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Correct forecasts for stations without history using curves learned from gauged stations."""
    inputs = Inputs(spark, folder)
    observations = materialize(inputs.observations)
    curves = ungauged.fit_ungauged_curves(
        inputs.stations,
        get_station_positions(inputs["catalogue"]),
        observations,
        inputs.simulation,
        new_scratch_path(spark, "model"),
    )
    return ungauged.correct_ungauged(
        inputs.served("ensembles"), inputs.stations, observations, curves
    )


def _learn_regional_factors(inputs: Inputs, paired_flows: DataFrame) -> DataFrame:
    positions = get_station_positions(inputs["catalogue"])
    model_path = new_scratch_path(inputs.spark, "model")
    return regional.fit_correction_factors(
        inputs.stations, inputs["traits"], positions, paired_flows, model_path
    )


def regional_forecast_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each station's daily forecast based on its catchment attributes and nearby gauges."""
    inputs = Inputs(spark, folder)
    paired_flows = regional.pair_daily_flows(
        inputs["network"], inputs.simulation, inputs.stations
    )
    factors = _learn_regional_factors(inputs, paired_flows)
    return regional.correct_forecasts(inputs.stat_days, inputs.stations, factors)


def regional_correction_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the improvement from regional correction at each gauge held out of training."""
    inputs = Inputs(spark, folder)
    paired_flows = materialize(
        regional.pair_daily_flows(inputs["network"], inputs.simulation, inputs.stations)
    )
    return regional.evaluate_holdout(
        paired_flows, inputs["traits"], _learn_regional_factors(inputs, paired_flows)
    )
