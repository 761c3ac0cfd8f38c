"""Per-station regression of observed gauge flow on the modelled flow of the station's reach.

Flows are compared as ``ln(1 + flow)``. The fitted relation adds a correction to the modelled value,
with scale, power and annual harmonic terms, plus a one-day lag term for gauges that lag the model.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from freshet.learning import huber
from freshet.operators.joins import fan_out_to_stations
from freshet.session import materialize
from freshet.sources.store import StoredTable

# The loss is linear beyond delta to resist spikes. Ridge keeps short records near "no correction".
_HUBER_DELTA = 0.25
_RIDGE = 0.5

# No river comes near e^25 m3/s. The cap stops an extreme input from overflowing to infinity.
_MAX_LOG_FLOW = 25

_SEASON_ANGLE = "dayofyear(flow_date) * 2 * pi() / 365.25"

# Wetness ranges from 0 at zero flow to 1 at high flow, so zero flow stays zero.
_WETNESS = "(1 - exp(-today))"
_FEATURES = [
    _WETNESS,
    f"{_WETNESS} * (1 - {_WETNESS})",
    f"{_WETNESS} * today / 2",
    f"{_WETNESS} * sin({_SEASON_ANGLE}) / 2",
    f"{_WETNESS} * cos({_SEASON_ANGLE}) / 2",
    "yesterday - today",
]

RELATIONS_SCHEMA = (
    "station_id STRING, n_pairs BIGINT, weights ARRAY<DOUBLE>, noise DOUBLE"
)
_EXTENDED_HISTORY_SCHEMA = (
    "station_id STRING, flow_date DATE, sim_cms DOUBLE, obs_cms DOUBLE, estimated_cms DOUBLE, "
    "flow_year INT"
)


def log_flow(cms: str) -> str:
    """Return SQL for the capped ``log1p`` transform used in training. Negative flow counts as 0."""
    return (
        f"if({cms} IS NULL, NULL, least(log1p(greatest({cms}, 0D)), {_MAX_LOG_FLOW}))"
    )


def inverse_log_flow(log_value: str) -> str:
    """Return SQL for the inverse of ``log_flow``. The result is finite and non-negative."""
    return f"expm1(least(greatest({log_value}, 0D), {_MAX_LOG_FLOW}))"


def with_modelled_flow(daily_flows: DataFrame, cms: str, *keys: str) -> DataFrame:
    """Add log flows ``today`` and ``yesterday``, using today's if the previous day is missing."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY flow_date)"
    return daily_flows.selectExpr("*", f"{log_flow(cms)} AS today").selectExpr(
        "*",
        f"if(lag(flow_date) {window} = flow_date - 1, lag(today) {window}, today) AS yesterday",
    )


# Log gauge flow predicted from a row's ``weights``; falls back to the modelled flow without them.
EXPECTED_LOG_FLOW = (
    "greatest(today + coalesce("
    + " + ".join(f"weights[{i}] * ({feature})" for i, feature in enumerate(_FEATURES))
    + ", 0D), 0D)"
)


def fit_relations(observations: DataFrame, modelled: DataFrame) -> DataFrame:
    """Fit ``weights`` and residual ``noise`` per station with paired observed and modelled days."""

    def fit_station(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = pdf.sort_values("day").drop(columns=["station_id", "day"]).to_numpy()
        target, features = matrix[:, 0], matrix[:, 1:]
        weights = huber.fit(features, target, _HUBER_DELTA, _RIDGE)
        noise = np.minimum(np.abs(target - features @ weights), 1).mean()
        return pd.DataFrame([(pdf["station_id"].iat[0], len(pdf), weights, noise)])

    return (
        observations.join(modelled.hint("merge"), ["reach_id", "flow_date"])
        .selectExpr(
            "station_id",
            "unix_date(flow_date) AS day",
            f"{log_flow('obs_cms')} - today AS target",
            *(f"{feature} AS term_{i}" for i, feature in enumerate(_FEATURES)),
        )
        .groupBy("station_id")
        .applyInPandas(fit_station, RELATIONS_SCHEMA)
    )


def extend_history(
    observations: DataFrame,
    simulation: DataFrame,
    stations: DataFrame,
    output_dir: str,
    held_out_year: int | None = None,
    min_days: int = 30,
) -> DataFrame:
    """Estimate each gauge's flow on every simulated day, storing the estimates and the relations.

    Observations from ``held_out_year`` appear in the result but are excluded from training.
    """
    spark = observations.sparkSession
    observations = materialize(observations)
    modelled = materialize(with_modelled_flow(simulation, "sim_cms", "reach_id"))
    training = observations
    if held_out_year is not None:
        training = observations.where(f"year(flow_date) <> {held_out_year:d}")
    relations = StoredTable(spark, f"{output_dir}/relations", RELATIONS_SCHEMA)
    relations.replace(fit_relations(training, modelled).where(f"n_pairs >= {min_days}"))

    extended = StoredTable(
        spark, f"{output_dir}/extended", _EXTENDED_HISTORY_SCHEMA, "flow_year"
    )
    extended.replace(
        fan_out_to_stations(
            modelled, stations, stations.join(relations.read(), "station_id")
        )
        .join(observations, ["station_id", "flow_date"], "left")
        .selectExpr(
            "*",
            f"{inverse_log_flow(EXPECTED_LOG_FLOW)} AS estimated_cms",
            "year(flow_date) AS flow_year",
        )
    )
    return extended.read().drop("flow_year")
