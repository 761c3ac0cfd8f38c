"""Compact alternatives to bias curves: a robust power law, and a running mean error."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from freshet.functions.units import is_finite, to_cmd
from freshet.learning import huber
from freshet.operators.joins import fan_out_to_stations
from freshet.operators.series import asof_join_before_issue
from freshet.schemas import DAY_KEY, STATION_DAY_KEY


def fit_power_laws(
    history: DataFrame, delta: float = 0.25, min_days: int = 30
) -> DataFrame:
    """Fit ``ln(obs) = intercept + slope * ln(sim)`` per station with outlier-robust Huber loss."""

    def fit_station(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_days or pdf["sim_cms"].nunique() < 2:
            return pd.DataFrame()
        x, y = np.log(pdf.sort_values("flow_date")[["sim_cms", "obs_cms"]].to_numpy()).T
        # Standardising keeps the equations well conditioned when the simulation hardly varies.
        x_mean, x_std = x.mean(), x.std() or 1.0
        beta0, beta1 = huber.fit(
            np.column_stack([np.ones(len(x)), (x - x_mean) / x_std]), y, delta
        )
        slope = beta1 / x_std
        intercept = beta0 - slope * x_mean
        loss = huber.mean_loss(y - intercept - slope * x, delta)
        return pd.DataFrame(
            [(pdf["station_id"].iat[0], len(pdf), intercept, slope, loss)]
        )

    return (
        history.where(
            f"obs_cms > 0 AND sim_cms > 0 AND {is_finite('greatest(obs_cms, sim_cms)')}"
        )
        .selectExpr(
            "station_id", "unix_date(flow_date) AS flow_date", "sim_cms", "obs_cms"
        )
        .groupBy("station_id")
        .applyInPandas(
            fit_station,
            "station_id STRING, n_days BIGINT, intercept DOUBLE, slope DOUBLE, mean_loss DOUBLE",
        )
    )


def running_bias(history: DataFrame, gain: float = 0.1) -> DataFrame:
    """Return each station's exponentially weighted mean error per paired day as ``bias_cms``.

    Each value depends on the previous one, a recurrence that window functions cannot express.
    """

    def smooth_errors(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        return pdf.assign(error=pdf["error"].ewm(alpha=gain, adjust=False).mean())

    errors = history.where("sim_cms IS NOT NULL").selectExpr(
        "station_id", "unix_date(flow_date) AS day", "sim_cms - obs_cms AS error"
    )
    return (
        errors.groupBy("station_id")
        .applyInPandas(smooth_errors, errors.schema)
        .selectExpr(
            "station_id", "date_from_unix_date(day) AS flow_date", "error AS bias_cms"
        )
    )


def correct_by_running_bias(
    daily_stats: DataFrame, stations: DataFrame, history: DataFrame, gain: float = 0.1
) -> DataFrame:
    """Subtract each station's latest running bias before the issue date from its forecast means."""
    forecasts = fan_out_to_stations(daily_stats.select(*DAY_KEY, "flow_mean"), stations)
    with_bias = asof_join_before_issue(
        forecasts, running_bias(history, gain), "bias_cms", "bias_cms"
    )
    return with_bias.selectExpr(
        *STATION_DAY_KEY,
        "bias_cms",
        f"greatest(flow_mean - {to_cmd('coalesce(bias_cms, 0D)')}, 0D) AS corrected_cmd",
    )
