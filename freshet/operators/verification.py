"""Verification of the simulation, forecasts and bias correction against gauge observations.

A *case* pairs a station's daily observation with one issue's forecast for that day. Values that
depend only on the forecast are computed once per reach, then fanned out to the reach's stations.
"""

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs
from freshet.functions.dates import LEAD_DAYS, month_start
from freshet.functions.units import clip_negative, to_cmd
from freshet.operators import bias, daily, high_flow
from freshet.operators.joins import fan_out_to_stations
from freshet.operators.series import (
    estimate_quantiles,
    asof_join_before_issue,
    collect_sorted_samples,
)

EXCEEDANCE_PCTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def _build_verification_cases(
    forecast_days: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    cases = fan_out_to_stations(forecast_days, stations, observations, "flow_date")
    return cases.withColumn("lead_days", *exprs(LEAD_DAYS))


def compute_flow_duration_curves(
    history: DataFrame, pcts: tuple[int, ...] = EXCEEDANCE_PCTS
) -> DataFrame:
    """Compute each station's observed and simulated flows at the given exceedance percentages."""
    flow_cols = ("obs_cms", "sim_cms")
    quantiles = ", ".join(
        f"{arrays.percentile(name, '100 - pct')} AS {name}" for name in flow_cols
    )
    point = (
        f"struct(pct AS exceedance_pct, bigint(size(obs_cms)) AS n_days, {quantiles})"
    )
    return (
        history.filter("sim_cms IS NOT NULL")
        .groupBy("station_id")
        .agg(
            *exprs(
                *(f"sort_array(collect_list({name})) AS {name}" for name in flow_cols)
            )
        )
        .selectExpr(
            "station_id",
            f"inline(transform(array({', '.join(map(str, pcts))}), pct -> {point}))",
        )
    )


def compute_simulation_skill(history: DataFrame) -> DataFrame:
    """Compute the simulation's RMSE, correlation and Nash-Sutcliffe efficiency per station."""
    mse = "mean(pow(sim_cms - obs_cms, 2))"
    obs_varies = "min(obs_cms) < max(obs_cms)"
    sim_varies = "min(sim_cms) < max(sim_cms)"
    pearson = "try_divide(covar_pop(obs_cms, sim_cms), stddev_pop(obs_cms) * stddev_pop(sim_cms))"
    return (
        history.filter("sim_cms IS NOT NULL")
        .groupBy("station_id")
        .agg(
            *exprs(
                "count(*) AS n_days",
                "mean(obs_cms) AS obs_mean",
                "mean(sim_cms) AS sim_mean",
                f"sqrt({mse}) AS rmse",
                f"if({obs_varies} AND {sim_varies}, {pearson}, NULL) AS correlation",
                f"if({obs_varies}, 1 - try_divide({mse}, var_pop(obs_cms)), NULL) AS nse",
            )
        )
    )


def compute_error_by_lead(
    daily_stats: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute forecast errors per station and lead day, alongside a persistence baseline."""
    cases = _build_verification_cases(daily_stats, observations, stations).selectExpr(
        "station_id",
        "issue_date",
        "lead_days",
        "obs_cmd",
        "flow_mean - obs_cmd AS error",
        "obs_cmd BETWEEN flow_min AND flow_max AS in_range",
    )
    return (
        asof_join_before_issue(cases, observations, "obs_cmd", "persisted")
        .groupBy("station_id", "lead_days")
        .agg(
            *exprs(
                "count(*) AS n_cases",
                "mean(error) AS mean_error",
                "mean(abs(error)) AS mae",
                "sqrt(mean(error * error)) AS rmse",
                "count_if(in_range) AS n_in_range",
                "mean(abs(persisted - obs_cmd)) AS persistence_mae",
            )
        )
    )


def ensemble_crps(
    member_days: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the continuous ranked probability score, RMSE and spread per station and lead day.

    Half the mean absolute difference between members equals a weighted sum of the sorted members,
    which avoids a pairwise comparison.
    """
    weighted = "transform(ordered, (flow, i) -> (2 * i + 1 - size(ordered)) * (flow - ordered[0]))"
    ensemble_stats = (
        member_days.selectExpr("* EXCEPT (members)", "sort_array(members) AS ordered")
        .selectExpr("*", f"{arrays.mean('ordered')} AS centre")
        .selectExpr(
            "*",
            f"{arrays.mean(weighted)} / size(ordered) AS dispersion",
            f"if(dispersion = 0, 0D, {arrays.variance('ordered', 'centre')}) AS variance",
        )
    )
    crps = f"greatest({arrays.mean('ordered', 'abs(v - obs_cmd)')} - dispersion, 0D)"
    return (
        _build_verification_cases(ensemble_stats, observations, stations)
        .groupBy("station_id", "lead_days")
        .agg(
            *exprs(
                "count(*) AS n_cases",
                f"mean({crps}) AS crps",
                "sqrt(mean(pow(centre - obs_cmd, 2))) AS rmse",
                "sqrt(mean(variance)) AS spread",
            )
        )
    )


def compute_rank_histogram(
    member_days: DataFrame, observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count observations at each rank within the ensemble, including ranks with a zero count."""
    doubled_rank = (
        "aggregate(members, 0, (n, v) -> n + int(v < obs_cmd) + int(v <= obs_cmd))"
    )
    return (
        _build_verification_cases(member_days, observations, stations)
        .selectExpr(
            "lead_days",
            "size(members) AS n_members",
            f"int({doubled_rank} div 2) AS rank",
        )
        .groupBy("lead_days", "n_members", "rank")
        .count()
        .groupBy("lead_days", "n_members")
        .agg(*exprs("map_from_entries(collect_list(struct(rank, count))) AS counts"))
        .selectExpr("*", "explode(sequence(0, n_members)) AS obs_rank")
        .selectExpr("* EXCEPT (counts)", "coalesce(counts[obs_rank], 0) AS n_cases")
    )


def compute_high_flow_reliability(
    probabilities: DataFrame, observations: DataFrame, bins: int = 10
) -> DataFrame:
    """Compute observed high-flow counts and Brier scores per lead day and probability bin."""
    thresholds = high_flow.compute_thresholds(observations, "station_id", "obs_cms")
    outcomes = observations.join(thresholds, "station_id").selectExpr(
        "reach_id", "flow_date", "obs_cms > level_cms AS is_high"
    )
    # Stations on a reach share its probabilities, so pre-aggregate by reach and day before joining.
    outcome_counts = outcomes.groupBy("reach_id", "flow_date").agg(
        *exprs("count(*) AS n", "count_if(is_high) AS n_high")
    )
    squared_error = (
        "n_high * pow(1 - probability, 2) + (n - n_high) * pow(probability, 2)"
    )
    return (
        probabilities.join(outcome_counts, ["reach_id", "flow_date"])
        .withColumn("lead_days", *exprs(LEAD_DAYS))
        .groupBy(
            "lead_days",
            *exprs(
                f"int(least({bins} * n_above div n_members, {bins - 1})) AS chance_bin"
            ),
        )
        .agg(
            *exprs(
                "sum(n) AS n_cases",
                "sum(n_high) AS n_high",
                "sum(n * probability) / sum(n) AS mean_probability",
                f"sum({squared_error}) / sum(n) AS brier",
            )
        )
    )


def estimate_error_quantiles(
    member_days: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    pcts: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate quantiles of member errors across all stations, per lead day."""
    errors = _build_verification_cases(member_days, observations, stations).selectExpr(
        "lead_days", "obs_cmd", "explode_outer(members) AS flow_cmd"
    )
    quantiles = estimate_quantiles(
        errors, ["lead_days"], "flow_cmd - obs_cmd", pcts, accuracy
    )
    return quantiles.toDF("lead_days", "pct", "n_errors", "error_cmd")


def compute_archive_skill(
    archived_days: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute ensemble-mean errors for the delivered files, per station and issue month."""
    forecasts = archived_days.selectExpr(
        "*", "array_compact(members) AS present"
    ).selectExpr(
        "station_id",
        "issue_date",
        "flow_date",
        f"{arrays.mean('present')} AS forecast_cmd",
    )
    # Filter out null forecasts after aggregating: predicate pushdown would move an earlier filter
    # below the file parsing and evaluate the parsing twice.
    return (
        forecasts.join(observations, ["station_id", "flow_date"])
        .selectExpr("station_id", "issue_date", "forecast_cmd - obs_cmd AS error")
        .groupBy("station_id", *exprs(f"{month_start('issue_date')} AS issue_month"))
        .agg(
            *exprs(
                "bigint(size(collect_set(if(error IS NULL, NULL, issue_date)))) AS n_issues",
                "count(error) AS n_cases",
                "mean(error) AS mean_error",
                "mean(abs(error)) AS mae",
            )
        )
        .filter("n_cases > 0")
    )


def evaluate_bias_correction(
    stats: DataFrame, observations: DataFrame, stations: DataFrame, curves: DataFrame
) -> DataFrame:
    """Compute each station's mean absolute forecast error before and after bias correction.

    Cases are grouped into one row per station, issue date and month to share one copy of the curve.
    """

    def mae_expr(days: str) -> str:
        forecast = to_cmd(arrays.mean("steps", clip_negative("v")))
        errors = (
            f"zip_with({days}, cases.obs_cmd, (steps, seen) -> abs({forecast} - seen))"
        )
        return f"sum({arrays.total(errors)}) / sum(size(cases))"

    monthly_cases = (
        _build_verification_cases(
            daily.group_steps_by_day(daily.get_complete_stat_steps(stats), "flow_avg"),
            observations,
            stations,
        )
        .groupBy("station_id", "issue_date", *exprs(bias.CAL_MONTH))
        .agg(*exprs("collect_list(struct(flow_avg, obs_cmd)) AS cases"))
        .selectExpr("*", "cases.flow_avg AS mapped")
        .join(curves, bias.CURVE_KEY, "left")
    )
    return (
        bias.apply_curves(monthly_cases, "mapped")
        .groupBy("station_id")
        .agg(
            *exprs(
                "sum(size(cases)) AS n_cases",
                "sum(if(bias_corrected, size(cases), 0)) AS n_corrected",
                f"{mae_expr('cases.flow_avg')} AS mae_raw",
                f"{mae_expr('mapped')} AS mae_corrected",
            )
        )
    )


def cross_validate_curves(
    history: DataFrame,
    simulation: DataFrame,
    stations: DataFrame,
    min_sample: int = bias.MIN_SAMPLE,
) -> DataFrame:
    """Evaluate the quantile mapping with leave-one-year-out cross-validation.

    Each month's observed and simulated samples are collected and sorted once. Each fold filters
    those arrays within the row, so history is shuffled once rather than once per year.
    """
    calendar_cols = ["year(flow_date) AS year", bias.CAL_MONTH]
    observed = collect_sorted_samples(
        history.selectExpr("*", *calendar_cols),
        ["station_id", "reach_id", "cal_month"],
        "struct(obs_cms, sim_cms, year)",
        "days",
    )
    simulated = collect_sorted_samples(
        simulation.selectExpr("*", *calendar_cols),
        ["reach_id", "cal_month"],
        "struct(sim_cms, year)",
        "simulated",
    )
    has_min_sample = f"least(size(obs), size(sim)) >= {min_sample}"
    folds = (
        fan_out_to_stations(simulated, stations, observed, "cal_month")
        .selectExpr(
            "*",
            "explode(array_distinct(filter(days, d -> d.sim_cms IS NOT NULL).year)) AS held_out",
        )
        .selectExpr(
            "station_id",
            "held_out",
            "filter(days, d -> d.year = held_out AND d.sim_cms IS NOT NULL) AS tested",
            "filter(days, d -> d.year <> held_out).obs_cms AS obs",
            "filter(simulated, d -> d.year <> held_out).sim_cms AS sim",
        )
        .selectExpr(
            "* EXCEPT (obs, sim)",
            "array(tested.sim_cms) AS mapped",
            f"if({has_min_sample}, {arrays.quantiles('obs', bias.SEGMENTS)}, NULL) AS obs",
            f"if({has_min_sample}, {arrays.quantiles('sim', bias.SEGMENTS)}, NULL) AS sim",
        )
    )

    def mae_expr(values: str) -> str:
        errors = f"zip_with({values}, tested.obs_cms, (flow, seen) -> abs(flow - seen))"
        return f"sum({arrays.total(errors)}) / sum(size(tested))"

    return (
        bias.apply_curves(bias.merge_knots(folds), "mapped")
        .groupBy("station_id", *exprs("held_out AS held_out_year"))
        .agg(
            *exprs(
                "sum(size(tested)) AS n_days",
                "sum(if(bias_corrected, size(tested), 0)) AS n_corrected",
                f"{mae_expr('tested.sim_cms')} AS mae_raw",
                f"{mae_expr('mapped[0]')} AS mae_corrected",
            )
        )
    )
