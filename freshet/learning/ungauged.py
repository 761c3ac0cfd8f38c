"""Bias curves for ungauged stations, learned from similar gauged stations.

A gauged station's bias is the log ratio of observed to simulated flow at a few quantiles of each
month. A station's peer groups are the gauged stations on its reach, in its area, and on rivers of
similar size. The weight of each peer group is learned by leave-one-out prediction of the gauged
stations. A fifth of the gauges are held out from training, and curves are returned only if they
significantly reduce the error on that holdout set.
"""

import json

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs, geo
from freshet.functions.members import daily_means
from freshet.functions.units import clip_negative
from freshet.learning.pooled import PooledModel
from freshet.operators import bias, daily
from freshet.operators.joins import fan_out_to_stations, salted_lookup_join
from freshet.operators.series import collect_sorted_samples
from freshet.schemas import STATION_DAY_KEY
from freshet.session import materialize
from freshet.sources.locations import Location

_PCTS = (5, 25, 50, 75, 95)
_AREA_KM = 50.0

# Grouping key expression for each type of peer group.
_PEER_GROUP_KEYS = {
    "reach": "reach_id",
    "area": f"if({geo.VALID_POSITION}, {geo.cell_key(_AREA_KM)}, NULL)",
    "size": "floor(ln(1 + sim))",
}
_MODEL = PooledModel(
    "peers", {"1": 0.0} | {f"{group}_bias": 0.0 for group in _PEER_GROUP_KEYS}, 2.0
)

# Clip the log bias, since a difference from the model beyond a factor of e^3 is implausible.
_MAX_BIAS = 3

_HOLDOUT_FILTER = "pmod(xxhash64(station_id), 5) = 0"
SCORE_FILE = "held_out.json"


def _monthly_quantiles(series: DataFrame, key: str, name: str) -> DataFrame:
    keys = [key, "cal_month"]
    flow = clip_negative(f"{name}_cms")
    quantiles = ", ".join(
        f"({pct}, {arrays.percentile('sample', pct)})" for pct in _PCTS
    )
    return (
        collect_sorted_samples(
            series.selectExpr("*", bias.CAL_MONTH), keys, flow, "sample"
        )
        .filter(f"size(sample) >= {bias.MIN_SAMPLE}")
        .selectExpr(*keys, f"inline(array({quantiles})) AS (pct, {name})")
    )


def _with_peer_biases(knots: DataFrame) -> DataFrame:
    """Add each peer group's leave-one-out mean bias, shrunk towards zero for small groups."""
    groups = ", ".join(
        f"('{group}' AS kin, {group} AS shared, cal_month, pct)"
        for group in _PEER_GROUP_KEYS
    )
    members = knots.selectExpr("*", f"explode(array({groups})) AS peers")
    members = members.filter("peers.shared IS NOT NULL")
    totals = members.groupBy("peers").agg(
        *exprs("sum(bias) AS total", "count(bias) AS n")
    )
    leave_one_out_mean = "(total - coalesce(bias, 0)) / (n - int(bias IS NOT NULL) + 1)"
    bias_exprs = (
        f"coalesce(max({leave_one_out_mean}) FILTER (WHERE peers.kin = '{group}'), 0) AS {group}_bias"
        for group in _PEER_GROUP_KEYS
    )
    return (
        salted_lookup_join(members, totals, "peers", "station_id")
        .groupBy(*knots.drop(*_PEER_GROUP_KEYS).columns)
        .agg(*exprs(*bias_exprs))
    )


def _evaluate_holdout(knots: DataFrame, prediction: str) -> dict:
    """Return the holdout mean absolute log errors and whether the improvement is significant."""
    station_errors = (
        knots.filter("held_out_bias IS NOT NULL")
        .groupBy("station_id")
        .agg(
            *exprs(
                "mean(abs(held_out_bias)) AS raw",
                f"mean(abs(held_out_bias - {prediction})) AS corrected",
            )
        )
    )
    is_significant = (
        "mean(raw - corrected) * sqrt(count(*)) > 2 * stddev(raw - corrected)"
    )
    score = station_errors.selectExpr(
        "count(*) AS n_stations",
        "mean(raw) AS raw_error",
        "mean(corrected) AS corrected_error",
        f"coalesce({is_significant}, false) AS beats_raw",
    )
    return score.first().asDict()


def fit_ungauged_curves(
    stations: DataFrame,
    positions: DataFrame,
    observations: DataFrame,
    simulation: DataFrame,
    model_dir: str,
) -> DataFrame:
    """Fit bias curves for stations with no observations, for each month simulated on their reach.

    The result is empty unless the holdout score, stored alongside the model, beats the raw flow.
    """
    log_ratio = f"least(greatest(ln(obs / sim), -{_MAX_BIAS}), {_MAX_BIAS})"
    gauged = observations.selectExpr("station_id", "true AS gauged").distinct()
    station_months = (
        stations.join(positions.selectExpr("*", *geo.CARTESIAN), "station_id", "left")
        .join(gauged, "station_id", "left")
        .selectExpr("*", "explode(sequence(1, 12)) AS cal_month")
    )
    knots = materialize(
        fan_out_to_stations(
            _monthly_quantiles(simulation, "reach_id", "sim"),
            stations,
            station_months,
            "cal_month",
        )
        .join(
            _monthly_quantiles(observations, "station_id", "obs"),
            [*bias.CURVE_KEY, "pct"],
            "left",
        )
        .selectExpr(
            *bias.CURVE_KEY,
            "pct",
            "sim",
            "gauged",
            f"if(obs > 0 AND sim > 0 AND NOT {_HOLDOUT_FILTER}, {log_ratio}, NULL) AS bias",
            f"if(obs > 0 AND sim > 0 AND {_HOLDOUT_FILTER}, {log_ratio}, NULL) AS held_out_bias",
            *(f"{key_expr} AS {group}" for group, key_expr in _PEER_GROUP_KEYS.items()),
        )
    )
    knots = materialize(_with_peer_biases(knots))
    # A station's knots are correlated, so a full set is weighted as a single example.
    model_location = Location(knots.sparkSession, model_dir)
    _MODEL.train(
        knots.filter("bias IS NOT NULL"),
        "bias",
        f"1 / {12 * len(_PCTS)}",
        model_location,
    )
    prediction = _MODEL.prediction(model_location)
    score = _evaluate_holdout(knots, prediction)
    model_location.create_text(SCORE_FILE, json.dumps(score, indent=2))

    predicted_obs = f"sim * exp({prediction})"
    pairs = (
        knots.filter(f"gauged IS NULL AND {score['beats_raw']}")
        .groupBy(*bias.CURVE_KEY)
        .agg(
            *exprs(
                "array_prepend(sort_array(collect_list(sim)), 0D) AS sim",
                f"array_prepend(sort_array(collect_list({predicted_obs})), 0D) AS obs",
            )
        )
    )
    # Skip months whose simulated quantiles are all zero: they give no ratio to scale high flows by.
    return bias.merge_knots(pairs.filter("array_max(sim) > 0"))


def correct_ungauged(
    ensembles: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    curves: DataFrame,
) -> DataFrame:
    """Return raw and bias-corrected daily ensemble statistics for each ungauged station."""
    gauged = observations.select("station_id").distinct()
    ungauged = materialize(stations.join(gauged, "station_id", "left_anti"))
    daily_ensembles = (
        daily.group_steps_by_day(daily.get_complete_member_steps(ensembles), "members")
        .selectExpr("*", f"{daily_means('members')} AS raw")
        .selectExpr("* EXCEPT (raw)", f"{arrays.mean('raw')} AS raw_cmd")
    )
    return (
        bias.correct_days(daily_ensembles, ungauged, curves, "members")
        .selectExpr("*", f"sort_array({daily_means('members')}) AS ordered")
        .selectExpr(
            *STATION_DAY_KEY,
            "raw_cmd",
            f"{arrays.mean('ordered')} AS corrected_cmd",
            *(
                f"{arrays.percentile('ordered', pct)} AS corrected_p{pct}_cmd"
                for pct in (10, 90)
            ),
            "bias_corrected",
        )
    )
