"""Compare forecasts with each reach's simulated history: high flow, seasonality and flood levels.

``simulation`` is the result of ``history.get_valid_simulation``, so a reach has one row per day.
"""

import math

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs
from freshet.functions.units import clip_negative, to_cmd
from freshet.operators.series import consecutive_run_id_expr, collect_sorted_samples
from freshet.schemas import DAY_KEY, FORECAST_KEY

HIGH_FLOW_PCT = 90
RETURN_YEARS = (2, 5, 10, 25, 50, 100)

_EULER_MASCHERONI = 0.5772156649


def compute_thresholds(
    series: DataFrame, key: str, value_col: str, pct: int = HIGH_FLOW_PCT
) -> DataFrame:
    """Compute ``level_cms``, the nearest-rank ``pct`` percentile of each key's daily values."""
    samples = collect_sorted_samples(series, [key], value_col, "sample")
    return samples.selectExpr(
        key, f"{arrays.nearest_rank_percentile('sample', pct)} AS level_cms"
    )


def compute_reach_thresholds(simulation: DataFrame) -> DataFrame:
    """Compute the high-flow threshold for each reach."""
    return compute_thresholds(simulation, "reach_id", "sim_cms")


def compute_exceedance_probabilities(
    member_days: DataFrame, simulation: DataFrame
) -> DataFrame:
    """Compute the daily fraction of members above the threshold and the expected excess volume."""
    threshold = to_cmd("level_cms")
    return member_days.join(
        compute_reach_thresholds(simulation), "reach_id"
    ).selectExpr(
        *DAY_KEY,
        "level_cms",
        "bigint(size(members)) AS n_members",
        f"{arrays.count_where('members', f'v > {threshold}')} AS n_above",
        "n_above / n_members AS probability",
        f"{arrays.mean('members', f'greatest(v - {threshold}, 0D)')} AS excess_m3",
    )


def find_episodes(daily_probabilities: DataFrame) -> DataFrame:
    """Find each forecast's consecutive days with at least half the members above the threshold."""
    return (
        daily_probabilities.filter("2 * n_above >= n_members")
        .selectExpr(
            "*", f"{consecutive_run_id_expr('flow_date', *FORECAST_KEY)} AS run"
        )
        .groupBy(*FORECAST_KEY, "run")
        .agg(
            *exprs(
                "min(flow_date) AS start_date",
                "max(flow_date) AS end_date",
                "int(count(*)) AS n_days",
                "max(probability) AS peak_probability",
                "min_by(flow_date, struct(-probability, flow_date)) AS peak_date",
                "sum(excess_m3) AS excess_m3",
            )
        )
        .drop("run")
    )


def rank_top_reaches(
    stat_days: DataFrame, simulation: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top reaches per issue date by the ratio of forecast peak to mean simulated flow.

    Spark applies the rank filter in every task before the shuffle, so no task sorts all the rows
    of an issue date.
    """
    mean_flow = to_cmd(f"mean({clip_negative('sim_cms')})")
    baselines = simulation.groupBy("reach_id").agg(*exprs(f"{mean_flow} AS normal_cmd"))
    return (
        stat_days.groupBy(*FORECAST_KEY)
        .agg(*exprs("max(flow_mean) AS peak_cmd"))
        .join(baselines.filter("normal_cmd > 0"), "reach_id")
        .selectExpr("*", "peak_cmd / normal_cmd AS ratio")
        .selectExpr(
            "issue_date",
            "row_number() OVER (PARTITION BY issue_date ORDER BY ratio DESC, reach_id) AS place",
            "* EXCEPT (issue_date)",
        )
        .filter(f"place <= {top_n}")
    )


def compute_seasonal_percentiles(
    stat_days: DataFrame, simulation: DataFrame
) -> DataFrame:
    """Compute each forecast day's percentile rank among its month's simulated days in prior years.

    The sample is filtered once per reach and month, and each day then needs two binary searches.
    """
    date_parts = ["year(flow_date) AS year", "month(flow_date) AS month"]
    flow_struct = f"struct({to_cmd(clip_negative('sim_cms'))} AS cmd, year)"
    simulated_days = simulation.selectExpr("*", *date_parts)
    monthly_samples = collect_sorted_samples(
        simulated_days, ["reach_id", "month"], flow_struct, "past"
    )
    n_below = arrays.count_below("sample", "flow_mean")
    n_at_or_below = arrays.count_below("sample", "flow_mean", inclusive=True)
    return (
        stat_days.groupBy("reach_id", *exprs(*date_parts))
        .agg(*exprs("collect_list(struct(issue_date, flow_date, flow_mean)) AS days"))
        .join(monthly_samples, ["reach_id", "month"], "left")
        .selectExpr(
            "*", "coalesce(filter(past, day -> day.year < year).cmd, array()) AS sample"
        )
        .selectExpr(
            "reach_id", "days", "sample", f"{arrays.mean('sample')} AS normal_cmd"
        )
        .selectExpr("* EXCEPT (days)", "inline(days)")
        .selectExpr(
            *DAY_KEY,
            "flow_mean",
            "bigint(size(sample)) AS n_days",
            "normal_cmd",
            f"try_divide(50D * ({n_below} + {n_at_or_below}), size(sample)) AS season_pct",
        )
    )


def return_period_flows(
    simulation: DataFrame,
    return_years: tuple[int, ...] = RETURN_YEARS,
    min_days: int = 300,
) -> DataFrame:
    """Estimate flood levels from a method-of-moments Gumbel fit to the annual maxima."""

    def frequency_factor(years: int) -> float:
        log_log_term = math.log(math.log(years / (years - 1)))
        return -math.sqrt(6) / math.pi * (_EULER_MASCHERONI + log_log_term)

    factors = ", ".join(
        f"({years}, {frequency_factor(years)}D)" for years in return_years
    )
    return (
        simulation.groupBy("reach_id", *exprs("year(flow_date)"))
        .agg(*exprs("count(*) AS n_days", "max(sim_cms) AS peak"))
        .filter(f"n_days >= {min_days}")
        .groupBy("reach_id")
        .agg(
            *exprs(
                "count(*) AS n_years",
                "mean(peak) AS centre",
                "stddev_samp(peak) AS spread",
            )
        )
        .filter("n_years >= 2")
        .selectExpr("*", f"inline(array({factors})) AS (return_years, factor)")
        .selectExpr(
            "reach_id",
            "return_years",
            "n_years",
            "centre + factor * spread AS flow_cms",
        )
    )


def compute_flood_probabilities(
    member_days: DataFrame, flood_levels: DataFrame
) -> DataFrame:
    """Compute the fraction of a forecast's members exceeding each return-period level on any day.

    ``first_date`` is the first day on which any member exceeds it. The comparison uses daily flows
    because the levels are also derived from daily flows.
    """
    threshold = to_cmd("flow_cms")
    return (
        member_days.groupBy(*FORECAST_KEY)
        .agg(*exprs("collect_list(struct(flow_date, members)) AS days"))
        .selectExpr(
            *FORECAST_KEY,
            f"{arrays.elementwise_max('days.members')} AS peaks",
            "transform(days, day -> (day.flow_date, array_max(day.members) AS top)) AS days",
        )
        .join(flood_levels, "reach_id")
        .selectExpr(
            *FORECAST_KEY,
            "return_years",
            "flow_cms AS level_cms",
            f"{arrays.count_where('peaks', f'v > {threshold}')} / size(peaks) AS probability",
            f"array_min(filter(days, day -> day.top > {threshold}).flow_date) AS first_date",
        )
    )
