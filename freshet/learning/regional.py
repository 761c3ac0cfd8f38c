"""Monthly correction factors for any station, from its catchment and a regional gauge network.

A gauge's bias in a calendar month is the median log ratio of observed to simulated flow. One model
predicts that bias from station attributes and the season. Its residuals are spatially correlated,
so a second model learns weights for the other gauges on a station's reach and at several spatial
scales. Held-out gauges are excluded from both models and used only to evaluate the factors.
"""

from pyspark.sql import DataFrame

from freshet.functions import exprs, geo
from freshet.functions.units import clip_negative, is_finite
from freshet.learning.pooled import PooledModel
from freshet.operators.bias import CAL_MONTH, CURVE_KEY
from freshet.operators.joins import fan_out_to_stations, salted_lookup_join
from freshet.operators.series import get_latest_rows
from freshet.schemas import STATION_DAY_KEY
from freshet.session import materialize
from freshet.sources.locations import Location

# Minimum days with positive observed and simulated flow needed to compute a monthly bias.
MIN_DAYS = 15

# Clip the log bias, since a difference from the model beyond a factor of e^3 is implausible.
_MAX_BIAS = 3


def _safe_log(value: str) -> str:
    return f"if({is_finite(value)}, ln({value}), NULL)"


def _clip_bias(bias: str) -> str:
    return f"least(greatest({bias}, -{_MAX_BIAS}), {_MAX_BIAS})"


# Each feature is scaled to vary by about 1, and is null where the recorded value is invalid.
_ATTRIBUTE_FEATURES = {
    "area": _safe_log("reach_drainage_km2"),
    "storage": "if(storage_share BETWEEN 0 AND 1, 4 * storage_share, NULL)",
    "irrigation": "if(irrigated_share BETWEEN 0 AND 1, 4 * irrigated_share, NULL)",
    "height": f"if({is_finite('elevation_m')}, asinh(elevation_m / 100), NULL)",
    **{
        kind: f"int(lower(structure) = '{kind}')"
        for kind in ("spillway", "culvert", "pump")
    },
}
_AREA_RATIO = f"nvl({_safe_log('drainage_km2')} - {_safe_log('reach_drainage_km2')}, 0) AS area_ratio"
_SEASONAL_FEATURES = [
    f"{feature} * {trig_fn}(radians(30 * cal_month))"
    for feature in ("1", "storage", "irrigation", "height")
    for trig_fn in ("cos", "sin")
]
# The prior is that flow is proportional to a station's drainage area.
_ATTRIBUTE_MODEL = PooledModel(
    "traits",
    {"area_ratio": 1.0}
    | dict.fromkeys(["1", *_ATTRIBUTE_FEATURES, *_SEASONAL_FEATURES], 0.0),
    1.0,
)

# Neighbours share a grid cell. Averaging several shifted grids per size reduces edge effects.
_CELL_KM = {"site": 2.0, "district": 60.0, "region": 180.0}
_N_SHIFTS = 4
_SPATIAL_SCALES = ("reach", *_CELL_KM)
_NEIGHBOUR_MODEL = PooledModel(
    "neighbours", {f"{scale}_bias": 0.25 for scale in _SPATIAL_SCALES}, 0.5
)


def pair_daily_flows(
    network: DataFrame, simulation: DataFrame, stations: DataFrame
) -> DataFrame:
    """Join each station-day's latest loaded ``obs_cms`` to ``sim_cms``, keeping finite pairs."""
    readings = (
        get_latest_rows(network, ["station_id", "flow_date"], "flow_cms")
        .withColumnRenamed("flow_cms", "obs_cms")
        .join(stations.select("station_id", "reach_id"), "station_id")
    )
    return (
        fan_out_to_stations(simulation, stations, readings, "flow_date")
        .filter(f"{is_finite('obs_cms')} AND {is_finite('sim_cms')}")
        .selectExpr("station_id", "flow_date", CAL_MONTH, "obs_cms", "sim_cms")
    )


def fit_correction_factors(
    stations: DataFrame,
    attributes: DataFrame,
    positions: DataFrame,
    daily_flows: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Fit a correction ``factor`` on the simulated flow for every station and ``cal_month``.

    ``daily_flows`` comes from ``pair_daily_flows``. Stations may be ungauged. Missing attributes
    are imputed with the mean, and a station without a position only has neighbours on its reach.
    """
    model_location = Location(stations.sparkSession, model_dir)
    biases = _monthly_biases(daily_flows).join(
        attributes.filter("held_out"), "station_id", "left_anti"
    )
    features = materialize(
        _build_station_features(stations, attributes, positions)
        .selectExpr("*", "explode(sequence(1, 12)) AS cal_month")
        .join(biases, CURVE_KEY, "left")
    )
    # A gauge's months are correlated, so all twelve are weighted as a single example.
    _ATTRIBUTE_MODEL.train(features, "bias", "1 / 12", model_location)
    features = features.selectExpr(
        "*", f"{_ATTRIBUTE_MODEL.prediction(model_location)} AS explained"
    )
    features = materialize(
        _with_neighbour_biases(features.selectExpr("*", "bias - explained AS rest"))
    )
    _NEIGHBOUR_MODEL.train(features, "rest", "1 / 12", model_location)
    bias = _clip_bias(f"explained + {_NEIGHBOUR_MODEL.prediction(model_location)}")
    return features.selectExpr(*CURVE_KEY, "reach_id", f"exp({bias}) AS factor")


def correct_forecasts(
    daily_stats: DataFrame, stations: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return each station's daily mean forecast, raw and scaled by its monthly factor."""
    forecasts = fan_out_to_stations(
        daily_stats.selectExpr("*", CAL_MONTH), stations, factors, "cal_month"
    )
    return forecasts.selectExpr(
        *STATION_DAY_KEY,
        "flow_mean AS raw_cmd",
        "factor",
        "factor * flow_mean AS corrected_cmd",
    )


def evaluate_holdout(
    daily_flows: DataFrame, attributes: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the raw and corrected mean absolute error of ``log(1 + flow)`` per held-out gauge."""

    def log_mae(flow: str) -> str:
        return f"mean(abs(log1p({clip_negative(flow)}) - log1p({clip_negative('obs_cms')})))"

    holdout_factors = factors.join(
        attributes.filter("held_out"), "station_id", "left_semi"
    )
    return (
        daily_flows.join(holdout_factors, CURVE_KEY)
        .groupBy("station_id")
        .agg(
            *exprs(
                "count(*) AS n_days",
                f"{log_mae('sim_cms')} AS raw_error",
                f"{log_mae('factor * sim_cms')} AS corrected_error",
            )
        )
    )


def _monthly_biases(daily_flows: DataFrame) -> DataFrame:
    return (
        daily_flows.filter("obs_cms > 0 AND sim_cms > 0")
        .groupBy(*CURVE_KEY)
        .agg(*exprs("median(ln(obs_cms) - ln(sim_cms)) AS bias", "count(*) AS n_days"))
        .filter(f"n_days >= {MIN_DAYS}")
        .selectExpr(*CURVE_KEY, f"{_clip_bias('bias')} AS bias")
    )


def _build_station_features(
    stations: DataFrame, attributes: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each station's Cartesian coordinates and mean-centred attribute features."""
    attributes = attributes.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _ATTRIBUTE_FEATURES.items())
    )
    means = attributes.selectExpr(
        *(f"round(nvl(mean({name}), 0), 6)" for name in _ATTRIBUTE_FEATURES)
    ).first()
    coordinates = positions.filter(geo.VALID_POSITION).selectExpr(
        "station_id", *geo.CARTESIAN
    )
    centred = (
        f"nvl({name} - ({mean}D), 0) AS {name}"
        for name, mean in zip(_ATTRIBUTE_FEATURES, means)
    )
    return (
        stations.select("station_id", "reach_id")
        .join(attributes, "station_id", "left")
        .join(coordinates, "station_id", "left")
        .selectExpr("station_id", "reach_id", *geo.AXES, _AREA_RATIO, *centred)
    )


def _with_neighbour_biases(residuals: DataFrame) -> DataFrame:
    """Add the leave-one-out mean residual (``rest``) per spatial scale, shrunk for small groups.

    Each cell is aggregated once and a station's own residual is subtracted, avoiding a self-join.
    """
    cells = ["('reach' AS span, 0 AS shift, reach_id AS cell, cal_month)"]
    for scale, cell_km in _CELL_KM.items():
        for shift in range(_N_SHIFTS):
            point = tuple(
                f"{axis} + {cell_km * shift / _N_SHIFTS}D" for axis in geo.AXES
            )
            cell = f"nvl2(x, {geo.cell_key(cell_km, point)}, NULL)"
            cells.append(
                f"('{scale}' AS span, {shift} AS shift, {cell} AS cell, cal_month)"
            )
    group_cols = [*CURVE_KEY, "reach_id", "explained", "rest"]
    members = residuals.selectExpr(
        *group_cols, f"explode(array({', '.join(cells)})) AS around"
    )
    members = members.filter("around.cell IS NOT NULL")
    totals = members.groupBy("around").agg(
        *exprs("sum(rest) AS total", "count(rest) AS n")
    )
    leave_one_out_mean = (
        "(nvl(total, 0) - nvl(rest, 0)) / (n - int(rest IS NOT NULL) + 1)"
    )
    bias_exprs = (
        f"nvl(mean({leave_one_out_mean}) FILTER (WHERE around.span = '{scale}'), 0) AS {scale}_bias"
        for scale in _SPATIAL_SCALES
    )
    joined = salted_lookup_join(members, totals, "around", "station_id")
    return joined.groupBy(*group_cols).agg(*exprs(*bias_exprs))
