"""Post-process raw forecasts into gauge point forecasts, intervals and high-flow probabilities.

Two sources of error are modelled. The difference between a gauge and the simulation of its reach
is learned per station from its long-term history. The difference between a forecast and the later
simulation of the same day grows with lead time, and is learned from past forecasts pooled across
all stations.

``forecasts`` has one row per reach, issue date and day, with ``flow_mean``, ``flow_p25`` and
``flow_p75`` in m3/d.
"""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from freshet.functions import arrays, exprs
from freshet.functions.dates import FORECAST_DAYS, LEAD_DAYS, date_literal
from freshet.functions.units import to_cms
from freshet.learning import relation
from freshet.learning.pooled import PooledModel
from freshet.learning.relation import log_flow, inverse_log_flow
from freshet.operators.bias import CAL_MONTH
from freshet.operators.high_flow import HIGH_FLOW_PCT
from freshet.operators.joins import fan_out_to_stations, count_stations_per_reach
from freshet.operators.series import collect_sorted_samples
from freshet.schemas import DAY_KEY, FORECAST_KEY, STATION_DAY_KEY
from freshet.session import materialize
from freshet.sources.locations import Location

MIN_HISTORY_DAYS = 30
_DEFAULT_NOISE = 0.3
_MIN_SCALE = 0.02

# Errors are correlated across adjacent days and issue dates, so a few weeks of examples have a
# small effective sample size. The priors are weighted as one month of independent days.
_PRIOR_ROWS = 30.0

_STATIONS_SCHEMA = (
    f"{relation.RELATIONS_SCHEMA}, reach_id BIGINT, n_stations BIGINT, level_cms DOUBLE, usual DOUBLE, "
    "normals MAP<INT, DOUBLE>"
)

# Predicts the residual of the per-station regression. Forecasts shrink towards the seasonal normal
# as lead time grows, and towards the gauge's mean log flow if that regression has little data.
_SHIFT_MODEL = PooledModel(
    "shift",
    {
        "wet": 0.0,
        "spread": 0.0,
        "skew": 0.0,
        "anomaly": 0.0,
        "anomaly * lead": 0.0,
        "(usual - expected) * doubt": 0.5,
    },
    _PRIOR_ROWS,
)

# Predicts the mean absolute error remaining after the shift.
_SCALE_MODEL = PooledModel(
    "scale",
    {"1": 0.02, "noise * wet": 1.0, "spread": 0.5, "lead * wet": 0.1},
    _PRIOR_ROWS,
)

# Predicts high-flow probability from the point forecast's margin over the threshold, normalised by
# the predicted error scale.
_HIGH_FLOW_MODEL = PooledModel(
    "high_flow", {"1": 0.0, "asinh(margin)": 1.8}, _PRIOR_ROWS, logistic=True
)


def summarise_members(daily_members: DataFrame) -> DataFrame:
    """Reduce daily ensemble members to the mean and quartiles expected in ``forecasts``."""
    return daily_members.selectExpr(
        *DAY_KEY, "sort_array(members) AS ordered"
    ).selectExpr(
        *DAY_KEY,
        f"{arrays.mean('ordered')} AS flow_mean",
        *(f"{arrays.percentile('ordered', pct)} AS flow_p{pct}" for pct in (25, 75)),
    )


class GaugeForecaster:
    """Train and apply the post-processing models stored in one folder.

    Training requires a new folder; prediction only reads from it. Stations on the same reach share
    forecast errors, so each is weighted by ``1 / n_stations`` during training.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def train(
        self,
        forecasts: DataFrame,
        observations: DataFrame,
        simulation: DataFrame,
        cutoff: dt.date,
    ) -> DataFrame:
        """Train the point forecast model on data before ``cutoff``.

        Returns past forecasts with their observations and errors, for use in ``train_intervals``
        and ``train_high_flow``.
        """
        before_cutoff = f"flow_date < {date_literal(cutoff)}"
        train_observations = observations.filter(before_cutoff)
        stations = _build_station_features(
            train_observations, simulation.filter(before_cutoff)
        )
        stations.write.parquet(f"{self._folder.uri}/stations")

        features = self._features(
            forecasts.filter(f"issue_date < {date_literal(cutoff)}")
        )
        labels = train_observations.selectExpr("station_id", "flow_date", "obs_cms")
        examples = materialize(features.join(labels, ["station_id", "flow_date"]))
        residual = f"{log_flow('obs_cms')} - expected"
        # Downweight large residuals to approximate a median fit that is robust to gauge spikes.
        _SHIFT_MODEL.train(
            examples, residual, f"share / greatest(abs({residual}), 0.3)", self._folder
        )
        return self._with_centre(examples).selectExpr(
            "*", f"{log_flow('obs_cms')} - centre AS error"
        )

    def train_intervals(self, examples: DataFrame, coverage: float = 0.8) -> None:
        """Fit the error scale and calibrate the interval multipliers for the target coverage."""
        tail_prob = (1 - coverage) / 2
        # A histogram of at most 20,001 bins keeps percentiles reproducible and memory use bounded.
        multipliers = (
            self._train_scale(examples)
            .groupBy(*exprs("round(least(greatest(error / scale, -100), 100), 2) AS z"))
            .agg(*exprs("sum(ceil(1e6 * share)) AS n"))
            .selectExpr(
                f"least(coalesce(percentile(z, {tail_prob}D, n), -2D), 0D) AS low",
                f"greatest(coalesce(percentile(z, {1 - tail_prob}D, n), 2D), 0D) AS high",
            )
        )
        self._folder.create_text(
            "multiples.json", json.dumps(multipliers.first().asDict())
        )

    def train_high_flow(self, examples: DataFrame) -> None:
        """Train the classifier for gauge readings that exceed the station's high-flow threshold."""
        margins = _with_margin(self._train_scale(examples))
        _HIGH_FLOW_MODEL.train(margins, "obs_cms > level_cms", "share", self._folder)

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Return ``raw_cms`` and ``predicted_cms`` for each trained station and forecast day."""
        return self._with_centre(self._features(forecasts)).selectExpr(
            *STATION_DAY_KEY,
            "raw_cms",
            f"{inverse_log_flow('centre')} AS predicted_cms",
        )

    def predict_intervals(self, forecasts: DataFrame) -> DataFrame:
        """Return ``low_cms`` and ``high_cms`` for each trained station and forecast day."""
        multipliers = json.loads(self._folder.read_text("multiples.json"))
        low, high = (
            f"centre + {float(multipliers[bound])}D * scale"
            for bound in ("low", "high")
        )
        return self._with_scale(
            self._with_centre(self._features(forecasts))
        ).selectExpr(
            *STATION_DAY_KEY,
            f"{inverse_log_flow(low)} AS low_cms",
            f"{inverse_log_flow(high)} AS high_cms",
        )

    def predict_high_flow(self, forecasts: DataFrame) -> DataFrame:
        """Return the high-flow threshold ``level_cms`` and its exceedance ``probability``."""
        predictions = self._with_scale(self._with_centre(self._features(forecasts)))
        return _with_margin(predictions).selectExpr(
            *STATION_DAY_KEY,
            "level_cms",
            f"{_HIGH_FLOW_MODEL.prediction(self._folder)} AS probability",
        )

    def _features(self, forecasts: DataFrame) -> DataFrame:
        stations = self._spark.read.schema(_STATIONS_SCHEMA).parquet(
            f"{self._folder.uri}/stations"
        )
        log_p25 = log_flow(to_cms("flow_p25"))
        log_p75 = log_flow(to_cms("flow_p75"))
        modelled = relation.with_modelled_flow(
            forecasts, to_cms("flow_mean"), *FORECAST_KEY
        )
        return fan_out_to_stations(modelled, stations, stations).selectExpr(
            *STATION_DAY_KEY,
            "level_cms",
            "usual",
            f"{to_cms('flow_mean')} AS raw_cms",
            f"{relation.EXPECTED_LOG_FLOW} AS expected",
            "1 - exp(-expected) AS wet",
            f"{log_p75} - {log_p25} AS spread",
            f"today - ({log_p75} + {log_p25}) / 2 AS skew",
            "coalesce(today - normals[month(flow_date)], 0D) AS anomaly",
            f"least(greatest({LEAD_DAYS}, 0) / {FORECAST_DAYS - 1}, 1) AS lead",
            f"coalesce(noise, {_DEFAULT_NOISE}D) AS noise",
            "10 / (10 + coalesce(n_pairs, 0)) AS doubt",
            "1 / n_stations AS share",
        )

    def _with_centre(self, df: DataFrame) -> DataFrame:
        shift = _SHIFT_MODEL.prediction(self._folder)
        return df.selectExpr("*", f"greatest(expected + {shift}, 0D) AS centre")

    def _train_scale(self, examples: DataFrame) -> DataFrame:
        if not _SCALE_MODEL.is_trained(self._folder):
            _SCALE_MODEL.train(examples, "least(abs(error), 2)", "share", self._folder)
        return self._with_scale(examples)

    def _with_scale(self, df: DataFrame) -> DataFrame:
        scale = _SCALE_MODEL.prediction(self._folder)
        return df.selectExpr("*", f"greatest({scale}, {_MIN_SCALE}D) AS scale")


def _with_margin(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"(centre - {log_flow('level_cms')}) / scale AS margin")


def _build_station_features(
    observations: DataFrame, simulation: DataFrame
) -> DataFrame:
    """Build features for stations with at least ``MIN_HISTORY_DAYS`` of history.

    These are the fitted regression, high-flow threshold, mean log flow and monthly normals.
    """
    modelled = materialize(
        relation.with_modelled_flow(simulation, "sim_cms", "reach_id")
    )
    monthly_samples = collect_sorted_samples(
        modelled.selectExpr("*", CAL_MONTH), ["reach_id", "cal_month"], "today", "days"
    )
    normals = monthly_samples.groupBy("reach_id").agg(
        *exprs(
            f"map_from_entries(collect_list((cal_month, {arrays.mean('days')}))) AS normals"
        )
    )
    stations = materialize(
        collect_sorted_samples(
            observations, ["station_id", "reach_id"], "obs_cms", "days"
        )
        .filter(f"size(days) >= {MIN_HISTORY_DAYS}")
        .selectExpr(
            "station_id",
            "reach_id",
            f"{arrays.nearest_rank_percentile('days', HIGH_FLOW_PCT)} AS level_cms",
            f"{arrays.mean('days', log_flow('v'))} AS usual",
        )
    )
    reaches = count_stations_per_reach(stations).join(normals, "reach_id", "left")
    relations = relation.fit_relations(observations, modelled)
    return fan_out_to_stations(reaches, stations, stations).join(
        relations, "station_id", "left"
    )
