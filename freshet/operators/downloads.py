"""Data quality checks for downloaded forecasts: completeness, consistency and re-sent data."""

import datetime as dt

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs
from freshet.functions.dates import (
    FORECAST_HOURS,
    by_end_of_issue_date,
    date_literal,
    hour_start,
    midnight,
    seconds_between,
    utc_day,
)
from freshet.functions.members import high_res, is_usable
from freshet.functions.units import all_present, clip_negative, nan_to_null, to_cmd
from freshet.operators import daily
from freshet.operators.joins import count_stations_per_reach
from freshet.operators.series import get_latest_rows, load_order_expr
from freshet.schemas import FORECAST_KEY, STATISTICS, STEP_KEY
from freshet.session import materialize

DOWNLOAD_KEY = [*FORECAST_KEY, "loaded_at"]


def compute_forecast_coverage(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Report the products present and the days left after cleaning, per forecast in either table.

    Each row is reduced to one flag during the scan, so no flow values are shuffled.
    """

    def flag_steps(raw_df: DataFrame, is_ensemble: bool, usable_expr: str) -> DataFrame:
        latest = get_latest_rows(
            raw_df.selectExpr("*", f"{usable_expr} AS usable"), STEP_KEY, "usable"
        )
        return latest.selectExpr("*", f"{is_ensemble} AS is_ensemble")

    def usable_days_expr(product_filter: str) -> str:
        return f"sort_array(collect_set({utc_day('ts')}) FILTER (WHERE usable AND {product_filter}))"

    step_flags = flag_steps(ensembles, True, is_usable("flows")).unionByName(
        flag_steps(stats, False, all_present(*STATISTICS))
    )
    return (
        step_flags.groupBy(*FORECAST_KEY)
        .agg(
            *exprs(
                "bool_or(is_ensemble) AS has_ensembles",
                "bool_or(NOT is_ensemble) AS has_stats",
                f"{usable_days_expr('is_ensemble')} AS member_days",
                f"{usable_days_expr('NOT is_ensemble')} AS stat_days",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN size(member_days) = 0 OR size(stat_days) = 0 THEN 'no_forecast'
                    WHEN member_days <> stat_days THEN 'day_mismatch' END AS reason""",
        )
    )


def find_day_mismatches(coverage: DataFrame) -> DataFrame:
    """Find forecasts whose members and statistics cover different days."""
    return coverage.filter("member_days <> stat_days").selectExpr(
        *FORECAST_KEY,
        "bigint(size(member_days)) AS n_member_days",
        "bigint(size(stat_days)) AS n_stat_days",
        "array_except(member_days, stat_days) AS only_members",
        "array_except(stat_days, member_days) AS only_stats",
        "size(member_days) = size(stat_days) AS same_count",
    )


def build_refetch_list(coverage: DataFrame, stations: DataFrame) -> DataFrame:
    """List the missing or unusable downloads to retry, once per reach that has a station.

    A forecast is expected for every day from a reach's first to its last issue date. For a reach
    with no forecasts, only the latest issue date overall is expected.
    """
    coverage = materialize(coverage)
    latest_issue_date: dt.date | None = coverage.selectExpr("max(issue_date)").first()[
        0
    ]
    fallback = date_literal(latest_issue_date) if latest_issue_date else "NULL"
    date_ranges = coverage.groupBy("reach_id").agg(
        *exprs(
            "min(issue_date) AS first",
            "datediff(max(issue_date), min(issue_date)) AS span",
        )
    )
    expected_forecasts = (
        count_stations_per_reach(stations)
        .join(date_ranges, "reach_id", "left")
        .selectExpr("*", "explode(sequence(0, coalesce(span, 0))) AS step")
        .selectExpr(
            "reach_id",
            "n_stations",
            f"coalesce(first, {fallback}) + step AS issue_date",
        )
        .filter("issue_date IS NOT NULL")
    )
    return (
        expected_forecasts.join(coverage, FORECAST_KEY, "left")
        .selectExpr(
            *FORECAST_KEY,
            "n_stations",
            """stack(2, 'ensembles', has_ensembles, member_days, 'stats', has_stats, stat_days)
               AS (product, has_rows, days)""",
        )
        .filter("days IS NULL OR size(days) = 0")
        .selectExpr(
            *FORECAST_KEY,
            "product",
            "if(has_rows, 'unusable', 'absent') AS reason",
            "n_stations",
        )
    )


def compute_completeness(ensembles: DataFrame) -> DataFrame:
    """Compute each ensemble forecast's completeness after cleaning and its clipped value count."""
    negative_count = (
        f"if(array_min(members) < 0, {arrays.count_where('members', 'v < 0')}, 0)"
    )
    is_expected_step = (
        f"{seconds_between(midnight('issue_date'), 'ts')} / 3600 "
        f"IN ({', '.join(map(str, FORECAST_HOURS))})"
    )
    steps = (
        daily.with_usable_members(ensembles)
        .selectExpr(
            *STEP_KEY,
            f"{load_order_expr(ensembles)} AS age",
            "members IS NOT NULL AS kept",
            f"{negative_count} AS n_negative",
            f"{high_res('flows')} IS NOT NULL AS has_high_res",
        )
        .groupBy(*STEP_KEY)
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "max_by(kept, age) AS kept",
                "max_by(n_negative, age) AS n_negative",
                "max_by(has_high_res, age) AS has_high_res",
            )
        )
    )
    totals = steps.groupBy(*FORECAST_KEY).agg(
        *exprs(
            "sum(n_rows) AS n_rows",
            "count(*) AS n_steps",
            "count_if(kept) AS n_kept",
            f"{len(FORECAST_HOURS)} - count_if(kept AND {is_expected_step}) AS n_lacking",
            "sum(n_negative) AS n_negative",
            "bool_or(has_high_res) AS has_high_res",
        )
    )
    load_counts = ensembles.groupBy(*FORECAST_KEY).agg(
        *exprs("count(DISTINCT loaded_at) AS n_loads")
    )
    return totals.join(load_counts, FORECAST_KEY).selectExpr(
        *FORECAST_KEY,
        "n_rows",
        "n_loads",
        "* EXCEPT (reach_id, issue_date, n_rows, n_loads)",
    )


def reconcile_stats(
    ensembles: DataFrame,
    stats: DataFrame,
    abs_tol: float = 0.001,
    rel_tol: float = 0.01,
) -> DataFrame:
    """Compare the provider's statistics with those derived from its members, per timestep."""
    stats_struct = f"struct({', '.join(STATISTICS)})"
    derived = daily.derive_step_stats(ensembles).selectExpr(
        *STEP_KEY, f"{stats_struct} AS derived"
    )
    reported = daily.get_complete_stat_steps(stats).selectExpr(
        *STEP_KEY, f"{stats_struct} AS given"
    )
    differences = {name: f"abs(derived.{name} - given.{name})" for name in STATISTICS}
    exceeds_tolerance = " OR ".join(
        f"{difference} > {abs_tol}D + {rel_tol}D * abs(given.{name})"
        for name, difference in differences.items()
    )
    return (
        derived.join(reported, STEP_KEY, "full")
        .groupBy(*FORECAST_KEY)
        .agg(
            *exprs(
                "count_if(derived IS NOT NULL AND given IS NOT NULL) AS n_compared",
                "count_if(given IS NULL) AS n_only_members",
                "count_if(derived IS NULL) AS n_only_stats",
                f"count_if({exceeds_tolerance}) AS n_disagreeing",
                f"max(greatest({', '.join(differences.values())})) AS max_abs_diff",
            )
        )
    )


def _pair_consecutive_downloads(ensembles: DataFrame) -> DataFrame:
    """Return each download after a forecast's first, with its ``previous_loaded_at``.

    The number of downloads per forecast is unbounded, so the window is also partitioned by hour.
    The first download in each hourly bucket is paired with the last one in the previous bucket.
    """
    forecast_key = ", ".join(FORECAST_KEY)
    downloads = ensembles.select(*DOWNLOAD_KEY).distinct()
    downloads = downloads.selectExpr("*", f"{hour_start('loaded_at')} AS hour")
    across_hours = (
        downloads.groupBy(*FORECAST_KEY, "hour")
        .agg(*exprs("min(loaded_at) AS loaded_at", "max(loaded_at) AS last"))
        .selectExpr(
            *DOWNLOAD_KEY, f"lag(last) OVER (PARTITION BY {forecast_key} ORDER BY hour)"
        )
    )
    within_hours = downloads.selectExpr(
        *DOWNLOAD_KEY,
        f"lag(loaded_at) OVER (PARTITION BY {forecast_key}, hour ORDER BY loaded_at)",
    )
    pairs = across_hours.union(within_hours).toDF(*DOWNLOAD_KEY, "previous_loaded_at")
    return pairs.filter("previous_loaded_at IS NOT NULL")


def diff_resent_forecasts(ensembles: DataFrame) -> DataFrame:
    """Summarize the changes between each re-sent forecast and its previous download."""
    pair_key = [*DOWNLOAD_KEY, "previous_loaded_at"]
    pair_downloads = _pair_consecutive_downloads(ensembles).selectExpr(
        "*",
        "stack(2, loaded_at, true, previous_loaded_at, false) AS (download, is_new)",
    )
    # The inner join filters out forecasts that were downloaded only once.
    pair_steps = ensembles.withColumnRenamed("loaded_at", "download").join(
        pair_downloads, [*FORECAST_KEY, "download"]
    )
    # Per element: the absolute difference, -1 if one value is missing, or null if both are.
    a, b = nan_to_null("a"), nan_to_null("b")
    value_diff = f"CASE WHEN {a} = {b} THEN 0D WHEN NOT {a} <=> {b} THEN nvl(abs({a} - {b}), -1D) END"
    # Most re-sent arrays are identical. Skip their element-wise diff if they contain any number.
    array_diff = (
        "if(old = new AND array_min(new) < double('NaN'), array(0D), "
        f"zip_with(coalesce(old, array()), coalesce(new, array()), (a, b) -> {value_diff}))"
    )
    return (
        pair_steps.groupBy(*pair_key, "ts")
        .agg(
            *exprs(
                "bool_or(is_new) AS in_new",
                "bool_or(NOT is_new) AS in_old",
                "first(flows) FILTER (WHERE is_new) AS new",
                "first(flows) FILTER (WHERE NOT is_new) AS old",
            )
        )
        .selectExpr("*", f"if(in_new AND in_old, {array_diff}, NULL) AS changes")
        .groupBy(*pair_key)
        .agg(
            *exprs(
                "count_if(in_new AND in_old) AS n_shared",
                "count_if(NOT in_old) AS n_added",
                "count_if(NOT in_new) AS n_absent",
                "count_if(array_min(changes) < 0 OR array_max(changes) > 0) AS n_changed",
                "nullif(max(array_max(changes)), -1) AS max_abs_change",
            )
        )
    )


def compare_issued_and_latest_stats(stats: DataFrame) -> DataFrame:
    """Compare each forecast day as of the end of its issue date with its latest version.

    Both versions are computed in one pass: they differ only in which loads are eligible.
    """
    has_all_stats = all_present(*STATISTICS)
    on_time = by_end_of_issue_date("loaded_at")
    load_orders = {
        "issued": f"if({on_time}, {load_order_expr(stats)}, NULL)",
        "final": load_order_expr(stats),
    }
    measures = {"mean": "flow_avg", "max": "flow_max"}
    step_aggs, daily_aggs = [], []
    for version, order in load_orders.items():
        for aggregate, source_col in measures.items():
            name = f"{version}_{aggregate}"
            step_aggs.append(
                f"max_by(if({has_all_stats}, {clip_negative(source_col)}, NULL), {order}) AS {name}"
            )
            daily_aggs.append(f"{to_cmd(f'{aggregate}({name})')} AS {name}")
    return (
        stats.groupBy(*STEP_KEY)
        .agg(*exprs(*step_aggs, f"bool_or(NOT {on_time}) AS loaded_later"))
        .groupBy(*FORECAST_KEY, *exprs(daily.FLOW_DATE))
        .agg(*exprs(*daily_aggs, "bool_or(loaded_later) AS loaded_later"))
        .filter("issued_mean IS NOT NULL OR final_mean IS NOT NULL")
    )
