"""Derived forecast products: volumes, peaks, system totals and revisions.

``member_days`` is the output of ``daily.member_days``, and ``daily_stats`` is the output of
``daily.compute_daily_stats``.
"""

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs
from freshet.functions.dates import midnight, seconds_between, utc_day
from freshet.functions.members import daily_means, high_res, member_number
from freshet.functions.units import SECONDS_PER_DAY, clip_negative, to_cmd
from freshet.operators import daily
from freshet.operators.joins import fan_out_to_stations, count_stations_per_reach
from freshet.operators.series import estimate_quantiles, get_latest_rows
from freshet.schemas import DAY_KEY, FORECAST_KEY, STEP_KEY

_FORECAST_KEY_SQL = ", ".join(FORECAST_KEY)


def build_continuous_series(
    observations: DataFrame, daily_stats: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build a daily series per station, filling gaps in observations with the latest forecast."""
    latest_forecasts = daily_stats.groupBy("reach_id", "flow_date").agg(
        *exprs(
            "max(issue_date) AS issue_date",
            "max_by(flow_mean, issue_date) AS flow_mean",
        )
    )
    return (
        fan_out_to_stations(latest_forecasts, stations)
        .join(observations, ["station_id", "flow_date"], "full")
        .selectExpr(
            "station_id",
            "flow_date",
            "coalesce(obs_cmd, flow_mean) AS flow_cmd",
            "if(obs_cmd IS NULL, 'forecast', 'observed') AS source",
            "if(obs_cmd IS NULL, issue_date, NULL) AS issue_date",
        )
    )


def revisions(daily_stats: DataFrame) -> DataFrame:
    """Track how the forecast for each reach and flow date changes across issue dates."""
    issue_window = "OVER (PARTITION BY reach_id, flow_date ORDER BY issue_date)"
    return daily_stats.selectExpr(
        "reach_id",
        "flow_date",
        "issue_date",
        "lead_days",
        "flow_mean",
        f"lag(issue_date) {issue_window} AS previous_issue_date",
        f"lag(flow_mean) {issue_window} AS previous_mean",
        f"try_divide(flow_mean, lag(flow_mean) {issue_window}) AS ratio",
        f"min(flow_mean) {issue_window} AS low_so_far",
        f"max(flow_mean) {issue_window} AS high_so_far",
    )


def compute_cumulative_volume_bands(member_days: DataFrame) -> DataFrame:
    """Compute each member's cumulative volume by day, then summarise across members."""
    window = f"OVER (PARTITION BY {_FORECAST_KEY_SQL} ORDER BY flow_date ROWS UNBOUNDED PRECEDING)"
    volumes = f"sort_array(slice({arrays.elementwise_sum('so_far')}, 1, size(members)))"
    return (
        member_days.selectExpr("*", f"collect_list(members) {window} AS so_far")
        .selectExpr(*DAY_KEY, "bigint(size(so_far)) AS n_days", f"{volumes} AS volumes")
        .selectExpr(
            "* EXCEPT (volumes)",
            "bigint(size(volumes)) AS n_members",
            "array_min(volumes) AS volume_min",
            f"{arrays.percentile('volumes', 25)} AS volume_p25",
            f"{arrays.mean('volumes')} AS volume_mean",
            f"{arrays.percentile('volumes', 75)} AS volume_p75",
            "array_max(volumes) AS volume_max",
        )
    )


def compute_system_total_flow(member_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum each member's flow across the system, counted once per reach and once per station."""
    weighted = member_days.join(count_stations_per_reach(stations), "reach_id")
    return (
        daily.explode_members(weighted, "flow_cmd")
        .groupBy("issue_date", "flow_date", "member")
        .agg(
            *exprs(
                "count(*) AS n_reaches",
                "sum(flow_cmd) AS reach_total_cmd",
                "sum(n_stations) AS n_stations",
                "sum(n_stations * flow_cmd) AS station_total_cmd",
            )
        )
    )


def compute_peak_outlook(member_steps: DataFrame) -> DataFrame:
    """Summarise the magnitude and timing of each forecast's member peaks at timestep resolution."""
    trace = f"transform(steps, step -> {clip_negative('get(step.members, i)')})"
    first_peak_ts = f"element_at(steps, int(array_position({trace}, peak))).ts"
    return (
        member_steps.groupBy(*FORECAST_KEY)
        .agg(*exprs("sort_array(collect_list(struct(ts, members))) AS steps"))
        .selectExpr("*", f"{arrays.elementwise_max('steps.members')} AS peaks")
        .selectExpr(
            *FORECAST_KEY,
            "sort_array(peaks) AS ordered",
            f"sort_array(transform(peaks, (peak, i) -> {first_peak_ts})) AS times",
            "int(array_position(peaks, array_max(peaks))) - 1 AS top",
        )
        .selectExpr(
            *FORECAST_KEY,
            "bigint(size(ordered)) AS n_members",
            "array_min(ordered) AS peak_min",
            f"{arrays.nearest_rank_percentile('ordered', 50)} AS peak_median",
            "array_max(ordered) AS peak_max",
            "array_min(times) AS earliest_peak_ts",
            f"{arrays.nearest_rank_percentile('times', 50)} AS median_peak_ts",
            "array_max(times) AS latest_peak_ts",
            f"{member_number('top')} AS top_member",
        )
    )


def build_lagged_ensemble(member_days: DataFrame, lag_days: int = 2) -> DataFrame:
    """Summarise each day's members pooled with those issued up to ``lag_days`` days earlier."""
    lag_window = (
        "OVER (PARTITION BY reach_id, flow_date ORDER BY unix_date(issue_date) "
        f"RANGE BETWEEN {lag_days} PRECEDING AND CURRENT ROW)"
    )
    return member_days.selectExpr(
        *DAY_KEY,
        f"count(*) {lag_window} AS n_issues",
        f"sort_array(flatten(collect_list(members) {lag_window})) AS pool",
    ).selectExpr(
        "* EXCEPT (pool)",
        "bigint(size(pool)) AS n_values",
        f"{arrays.mean('pool')} AS flow_mean",
        *(f"{arrays.percentile('pool', pct)} AS flow_p{pct}" for pct in (10, 50, 90)),
    )


def compute_time_weighted_volumes(member_steps: DataFrame) -> DataFrame:
    """Compute each member's daily volume by trapezoidal integration over its timesteps.

    Members present in the same timesteps form a band and share segments, so sorting and splitting
    at midnight happen once per band. If all member arrays have the same length, there is one band.
    """
    lengths = f"sort_array(collect_set(size(members)) OVER (PARTITION BY {_FORECAST_KEY_SQL}))"
    bands = "transform(lengths, (n, i) -> struct(coalesce(get(lengths, i - 1), 0) AS skip, n))"
    window = f"OVER (PARTITION BY {_FORECAST_KEY_SQL}, skip ORDER BY start)"
    segments = (
        member_steps.selectExpr("*", f"{lengths} AS lengths")
        .selectExpr("*", f"inline(filter({bands}, band -> band.n <= size(members)))")
        .selectExpr(
            *FORECAST_KEY,
            "skip",
            f"{seconds_between(midnight('issue_date'), 'ts')} AS start",
            "slice(members, skip + 1, n - skip) AS at_start",
        )
        .selectExpr(
            "*", f"lead(start) {window} AS stop", f"lead(at_start) {window} AS at_stop"
        )
        .filter("stop IS NOT NULL")
    )
    day = SECONDS_PER_DAY
    daily_segments = (
        segments.selectExpr(
            "*",
            f"explode(sequence(floor(start / {day}), ceil(stop / {day}) - 1)) AS lead",
        )
        .selectExpr(
            "*",
            f"greatest(start, lead * {day}) AS t0",
            f"least(stop, (lead + 1) * {day}) AS t1",
        )
        .selectExpr(
            "*",
            "issue_date + int(lead) AS flow_date",
            "t1 - t0 AS seconds",
            "((t0 + t1) / 2 - start) / (stop - start) AS midway",
        )
    )
    # The mean of a linear function over an interval equals its value at the midpoint.
    flow = f"{clip_negative('first')} * (1 - midway) + {clip_negative('at_stop[i]')} * midway"
    return (
        daily_segments.selectExpr("*", "posexplode(at_start) AS (i, first)")
        .groupBy(*DAY_KEY, *exprs(f"{member_number('skip + i')} AS member"))
        .agg(
            *exprs(
                "sum(seconds) / 3600 AS covered_hours",
                f"sum(({flow}) * seconds) AS volume_m3",
            )
        )
    )


def compare_high_res_to_ensemble(ensembles: DataFrame) -> DataFrame:
    """Compute the high-resolution run's daily flow and its rank within the ensemble."""
    combined = daily.with_usable_members(ensembles).selectExpr(
        "*", f"{high_res('flows')} AS fine"
    )
    steps = get_latest_rows(combined, STEP_KEY, "members", "fine")
    return (
        daily.group_steps_by_day(steps, "members", "fine")
        .filter("size(fine) > 0")
        .selectExpr(
            *DAY_KEY,
            "bigint(size(fine)) AS n_steps",
            f"{to_cmd(arrays.mean('fine', clip_negative('v')))} AS high_res_cmd",
            f"{daily_means('members')} AS members",
        )
        .selectExpr(
            "* EXCEPT (members)",
            "bigint(size(members)) AS n_members",
            f"{arrays.mean('members')} AS ensemble_mean_cmd",
            f"{arrays.count_where('members', 'v < high_res_cmd')} AS n_below",
        )
    )


def estimate_model_climate(
    member_steps: DataFrame,
    pcts: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 400,
) -> DataFrame:
    """Estimate quantiles of member values across all forecasts, per reach and lead day."""
    keys = ["reach_id", "lead_days"]
    # Shuffle before exploding the arrays, so each quantile sketch is built in one partition rather
    # than merged from many partial sketches. A key holds one day's timesteps per issue date.
    values = (
        member_steps.selectExpr(
            "*", f"datediff({utc_day('ts')}, issue_date) AS lead_days"
        )
        .hint("rebalance", *keys)
        .sortWithinPartitions(*keys)
        .selectExpr(*keys, "explode_outer(members) AS v")
    )
    quantiles = estimate_quantiles(values, keys, clip_negative("v"), pcts, accuracy)
    return quantiles.toDF(*keys, "pct", "n_values", "flow_cms")
