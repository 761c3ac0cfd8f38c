"""Clean sub-daily forecasts in m3/s and aggregate them to UTC days in m3/d.

The order matters: keep the latest load per timestep, exclude the high-resolution run, drop the
timesteps that are still incomplete, clip negatives to 0, and only then aggregate.
"""

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs
from freshet.functions.dates import LEAD_DAYS, utc_day
from freshet.functions.members import (
    daily_means,
    is_complete,
    member_number,
    without_high_res,
)
from freshet.functions.units import all_present, clip_negative, to_cmd
from freshet.operators.series import (
    get_latest_rows,
    load_order_expr,
    drop_superseded_loads,
)
from freshet.schemas import DAY_KEY, FORECAST_KEY, STATISTICS, STEP_KEY

FLOW_DATE = f"{utc_day('ts')} AS flow_date"

# Daily aggregate function for each statistic. Boundary files hold the sum of flow_avg, not its
# mean, so it is inflated by a factor of the day's timestep count and may exceed flow_max.
DAILY_AGGREGATES = {
    "flow_max": "max",
    "flow_p75": "mean",
    "flow_avg": "sum",
    "flow_p25": "mean",
    "flow_min": "min",
}


def with_usable_members(ensembles: DataFrame) -> DataFrame:
    """Add ``members``: the flows excluding the high-resolution run, or null if incomplete.

    An incomplete row must still supersede older loads, but only its key needs to be shuffled.
    """
    return ensembles.selectExpr(
        "*", f"{without_high_res('flows')} AS members"
    ).withColumn("members", *exprs(f"if({is_complete('members')}, members, NULL)"))


def get_complete_member_steps(ensembles: DataFrame) -> DataFrame:
    """Return the ``members`` of each timestep whose latest load has every member."""
    latest = get_latest_rows(with_usable_members(ensembles), STEP_KEY, "members")
    return latest.filter("members IS NOT NULL")


def get_complete_stat_steps(stats: DataFrame) -> DataFrame:
    """Return the timesteps whose latest load has all five statistics."""
    return get_latest_rows(stats, STEP_KEY, *STATISTICS).filter(
        all_present(*STATISTICS)
    )


def group_steps_by_day(steps: DataFrame, *columns: str) -> DataFrame:
    """Group by forecast day, collecting each column's non-null values into a time-ordered array.

    The fixed order makes floating-point sums deterministic. The result is partitioned by forecast,
    so windows and aggregates over a forecast's days need no further shuffle.
    """
    collect_exprs = (
        f"sort_array(collect_list(if({name} IS NULL, NULL, struct(ts, {name})))).{name} AS {name}"
        for name in columns
    )
    return (
        steps.repartition(*FORECAST_KEY)
        .groupBy(*FORECAST_KEY, *exprs(FLOW_DATE))
        .agg(*exprs(*collect_exprs))
    )


def group_latest_steps_by_day(**products: DataFrame) -> DataFrame:
    """Group each timestep's latest load like ``group_steps_by_day``, in one scan and one shuffle.

    Each keyword names the flow array column of its DataFrame. A timestep is dropped if that column
    is null in its latest load. Duplicates and large volumes of superseded loads are removed in the
    scan tasks, before the shuffle.
    """

    def tag_product(product_index: int, name: str) -> DataFrame:
        loads = products[name]
        order_cols = [
            column for column in ("loaded_at", "file_id") if column in loads.columns
        ]
        return loads.filter(f"{load_order_expr(loads)} IS NOT NULL").selectExpr(
            *STEP_KEY, *order_cols, f"{product_index} AS product", f"{name} AS flows"
        )

    def latest_steps_expr(product_index: int, name: str) -> str:
        is_superseded = (
            "v.ts <=> get(loads, i + 1).ts AND v.product <=> get(loads, i + 1).product"
        )
        is_valid = f"v.product = {product_index} AND v.flows IS NOT NULL AND NOT ({is_superseded})"
        return f"filter(loads, (v, i) -> {is_valid}) AS {name}"

    def day_slice_expr(name: str) -> str:
        start = f"greatest(int(array_position({name}_days, day)), 1)"
        length = f"size({name}_days) - size(array_remove({name}_days, day))"
        return f"slice({name}, {start}, {length}) AS {name}"

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    loads = reduce(union, starmap(tag_product, enumerate(products)))
    collect_expr = f"sort_array(collect_set(struct(product, ts, {load_order_expr(loads)}, flows))) AS loads"
    # Wrap each date in a struct so that array lookups also match null dates.
    to_day_struct = f"ts -> struct({FLOW_DATE})"
    day_exprs = (
        f"transform({name}.ts, {to_day_struct}) AS {name}_days" for name in products
    )
    all_days = (
        f"array_distinct(concat({', '.join(f'{name}_days' for name in products)}))"
    )
    return (
        drop_superseded_loads(loads, "product")
        .groupBy(*FORECAST_KEY)
        .agg(*exprs(collect_expr))
        .selectExpr(*FORECAST_KEY, *starmap(latest_steps_expr, enumerate(products)))
        .selectExpr(
            *FORECAST_KEY, *day_exprs, *(f"{name}.flows AS {name}" for name in products)
        )
        .selectExpr("*", f"explode({all_days}) AS day")
        .selectExpr(*FORECAST_KEY, "day.flow_date", *map(day_slice_expr, products))
    )


def member_days(ensembles: DataFrame) -> DataFrame:
    """Return one row per forecast day with ``members`` in m3/d. A partial day counts as full."""
    days = group_steps_by_day(get_complete_member_steps(ensembles), "members")
    return days.selectExpr(*DAY_KEY, f"{daily_means('members')} AS members")


def explode_members(df: DataFrame, value_col: str) -> DataFrame:
    """Explode ``members`` into a ``member`` number and a value column named ``value_col``."""
    other_cols = [column for column in df.columns if column != "members"]
    return df.selectExpr(
        *other_cols, f"posexplode_outer(members) AS (position, {value_col})"
    ).selectExpr(*other_cols, f"{member_number('position')} AS member", value_col)


def compute_daily_member_flows(ensembles: DataFrame) -> DataFrame:
    """Compute daily flows in m3/d, with one row per forecast day and member."""
    return explode_members(member_days(ensembles), "flow_cmd").selectExpr(
        *DAY_KEY, "member", f"{LEAD_DAYS} AS lead_days", "flow_cmd"
    )


def compute_daily_stats(stats: DataFrame) -> DataFrame:
    """Aggregate the provider's statistics by day in m3/d. ``flow_mean`` is the true daily mean."""
    agg_exprs = (
        f"{to_cmd(f'{aggregate}({clip_negative(name)})')} AS {name}"
        for name, aggregate in DAILY_AGGREGATES.items()
    )
    true_mean = to_cmd(f"mean({clip_negative('flow_avg')})")
    return (
        get_complete_stat_steps(stats)
        .groupBy(*FORECAST_KEY, *exprs(FLOW_DATE))
        .agg(*exprs("count(*) AS n_steps", *agg_exprs, f"{true_mean} AS flow_mean"))
        .selectExpr(
            *DAY_KEY, f"{LEAD_DAYS} AS lead_days", "n_steps", *STATISTICS, "flow_mean"
        )
    )


def with_member_statistics(steps: DataFrame) -> DataFrame:
    """Add ``n_members`` and the five statistics across each row's ``members``, unclipped."""
    return (
        steps.selectExpr("*", "sort_array(members) AS ordered")
        .selectExpr(
            "*",
            "array_size(ordered) AS n_members",
            "array_max(ordered) AS flow_max",
            f"{arrays.percentile('ordered', 75)} AS flow_p75",
            f"{arrays.mean('ordered')} AS flow_avg",
            f"{arrays.percentile('ordered', 25)} AS flow_p25",
            "array_min(ordered) AS flow_min",
        )
        .drop("ordered")
    )


def derive_step_stats(ensembles: DataFrame) -> DataFrame:
    """Derive the five statistics from the members of each timestep whose latest load is complete.

    They are computed before deduplication, so six values per row are shuffled instead of 51.
    """
    step_stats = with_member_statistics(with_usable_members(ensembles))
    latest = get_latest_rows(step_stats, STEP_KEY, "n_members", *STATISTICS)
    return latest.filter("n_members IS NOT NULL")
