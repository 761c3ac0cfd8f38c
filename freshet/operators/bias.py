"""Bias correction by monthly empirical quantile mapping, or flow-duration-curve matching.

A *curve* is keyed by station and calendar month. It is one row with three parallel arrays:
``knots``, ``sim`` and ``obs``. Curves are applied to raw m3/s, before cleaning and rollup.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from freshet.functions import arrays, exprs
from freshet.functions.dates import month_start
from freshet.functions.members import nans_to_null
from freshet.operators.joins import fan_out_to_stations
from freshet.operators.series import get_latest_rows, collect_sorted_samples
from freshet.schemas import FORECAST_KEY, RAW_STATISTICS, STATION_FORECAST_KEY, STEP_KEY

SEGMENTS = 100
MIN_SAMPLE = 30

CURVE_KEY = ["station_id", "cal_month"]
CAL_MONTH = "month(flow_date) AS cal_month"


def merge_knots(quantiles: DataFrame) -> DataFrame:
    """Build curves from the quantile arrays ``sim`` and ``obs``.

    Knots that share a simulated value, as in a dry month, are merged at their mean observed value.
    """
    run_starts = (
        "filter(sequence(0, array_size(sim) - 1), i -> NOT sim[i] <=> get(sim, i - 1))"
    )
    run_end = "coalesce(get(knots, n + 1), size(obs))"
    # Average the differences from the first value so that the mean of equal values is exact.
    mean_delta = arrays.mean(f"slice(obs, i + 1, {run_end} - i)", "(v - obs[i])")
    merge_exprs = {
        "sim": "transform(knots, i -> sim[i])",
        "obs": f"transform(knots, (i, n) -> if({run_end} = i + 1, obs[i], obs[i] + {mean_delta}))",
    }
    return quantiles.selectExpr("*", f"{run_starts} AS knots").selectExpr(
        "* EXCEPT (sim, obs)",
        *(
            f"if(size(knots) = size(sim), {name}, {expr}) AS {name}"
            for name, expr in merge_exprs.items()
        ),
    )


def fit_curves(
    observations: DataFrame,
    simulation: DataFrame,
    stations: DataFrame,
    segments: int = SEGMENTS,
    min_sample: int = MIN_SAMPLE,
) -> DataFrame:
    """Fit a curve for each station and month where both series have at least ``min_sample`` values.

    Simulated quantiles are computed once per reach, however many stations share it.
    """

    def compute_monthly_quantiles(
        series: DataFrame, keys: list[str], name: str
    ) -> DataFrame:
        keys = [*keys, "cal_month"]
        samples = collect_sorted_samples(
            series.selectExpr("*", CAL_MONTH), keys, f"{name}_cms", "sample"
        )
        return samples.where(f"size(sample) >= {min_sample}").selectExpr(
            *keys, f"{arrays.quantiles('sample', segments)} AS {name}"
        )

    observed = compute_monthly_quantiles(
        observations, ["station_id", "reach_id", "file_name"], "obs"
    )
    simulated = compute_monthly_quantiles(simulation, ["reach_id"], "sim")
    return merge_knots(fan_out_to_stations(simulated, stations, observed, "cal_month"))


def explode_knots(curves: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode curves to long format: ``knot``, ``sim_cms`` and ``obs_cms``."""
    return curves.selectExpr(
        *CURVE_KEY,
        "inline(arrays_zip(knots, sim, obs)) AS (knot, sim_cms, obs_cms)",
        *extra_columns,
    )


@F.arrow_udf(ArrayType(ArrayType(DoubleType())))
def _map_flows(steps: pa.Array, sim: pa.Array, obs: pa.Array) -> pa.Array:
    """Apply each row's curve to its nested flow arrays, preserving their shape.

    Spark interprets array lambdas, which made the same binary search five times slower in SQL.
    """

    def get_relative_offsets(list_array: pa.Array) -> np.ndarray:
        offsets = list_array.offsets.to_numpy()
        return offsets - offsets[0]

    flow_lists = steps.flatten()
    step_offsets = get_relative_offsets(steps)
    flow_offsets = get_relative_offsets(flow_lists)
    knot_offsets = get_relative_offsets(sim)
    row_offsets = flow_offsets[step_offsets]
    flows = flow_lists.flatten().to_numpy(zero_copy_only=False, writable=True)
    sim_values = sim.flatten().to_numpy()
    obs_values = obs.flatten().to_numpy()
    for row in np.flatnonzero(np.diff(knot_offsets)):
        knots = slice(knot_offsets[row], knot_offsets[row + 1])
        x, y = sim_values[knots], obs_values[knots]
        raw = flows[row_offsets[row] : row_offsets[row + 1]]
        extrapolated = raw * (y[-1] / x[-1]) if x[-1] else y[-1]
        np.copyto(
            raw,
            np.where(raw > x[-1], extrapolated, np.interp(raw, x, y)),
            where=~np.isnan(raw),
        )
    mapped = pa.ListArray.from_arrays(
        flow_offsets, pa.array(flows, from_pandas=True), mask=flow_lists.is_null()
    )
    return pa.ListArray.from_arrays(step_offsets, mapped, mask=steps.is_null())


def apply_curves(df: DataFrame, *columns: str) -> DataFrame:
    """Bias-correct ``columns``, each a nested array of m3/s, using each row's ``sim`` and ``obs``.

    Flows below the first knot are clamped to its observed value. Flows above the last are scaled by
    that knot's ratio, so floods are not capped. Rows without a curve pass through with
    ``bias_corrected`` set to false, and their flows never leave the JVM. NaN becomes null.
    """

    def correct_column(column: str) -> Column:
        mapped = _map_flows(F.expr(f"if(sim IS NULL, NULL, {column})"), "sim", "obs")
        return F.coalesce(
            mapped, F.expr(f"transform({column}, raw -> {nans_to_null('raw')})")
        )

    flagged = df.selectExpr("*", "sim IS NOT NULL AS bias_corrected")
    return flagged.withColumns({name: correct_column(name) for name in columns}).drop(
        "sim", "obs"
    )


def correct_days(
    forecast_days: DataFrame, stations: DataFrame, curves: DataFrame, *columns: str
) -> DataFrame:
    """Fan out each reach's forecast days to its stations and apply the curve for each day's month.

    Curves are joined to the stations first. Forecasts then cross the network once per reach, and
    nothing is shuffled after the fan-out.
    """
    station_months = stations.selectExpr(
        "station_id", "reach_id", "explode(sequence(1, 12)) AS cal_month"
    )
    station_curves = station_months.join(
        curves.select(*CURVE_KEY, "sim", "obs"), CURVE_KEY, "left"
    )
    station_days = fan_out_to_stations(
        forecast_days.selectExpr("*", CAL_MONTH), stations, station_curves, "cal_month"
    )
    return apply_curves(station_days, *columns).drop("cal_month")


def _correct_steps(
    steps: DataFrame, stations: DataFrame, curves: DataFrame
) -> DataFrame:
    """Bias-correct each timestep's ``flows``, batched as one row and curve per forecast month."""
    monthly_steps = steps.groupBy(
        *FORECAST_KEY, *exprs(f"{month_start('ts')} AS flow_date")
    ).agg(*exprs("collect_list(struct(ts, flows)) AS steps"))
    monthly_steps = monthly_steps.selectExpr(
        "* EXCEPT (steps)", "steps.ts AS times", "steps.flows AS flows"
    )
    return correct_days(monthly_steps, stations, curves, "flows").selectExpr(
        *STATION_FORECAST_KEY,
        "inline(arrays_zip(times, flows)) AS (ts, flows)",
        "bias_corrected",
    )


def correct_ensembles(
    ensembles: DataFrame, stations: DataFrame, curves: DataFrame
) -> DataFrame:
    """Bias-correct all ensemble members per station, using the latest row for each timestep."""
    return _correct_steps(
        get_latest_rows(ensembles, STEP_KEY, "flows"), stations, curves
    )


def correct_stats(
    stats: DataFrame, stations: DataFrame, curves: DataFrame
) -> DataFrame:
    """Bias-correct each statistic independently per station, using each timestep's latest row."""
    steps = get_latest_rows(stats, STEP_KEY, *RAW_STATISTICS).withColumn(
        "flows", *exprs(f"array({', '.join(RAW_STATISTICS)})")
    )
    stat_exprs = (
        f"flows[{index}] AS {name}" for index, name in enumerate(RAW_STATISTICS)
    )
    return _correct_steps(steps, stations, curves).selectExpr(
        "station_id", "issue_date", "ts", *stat_exprs, "bias_corrected"
    )
