"""Helpers for deduplicating append-only download tables and processing daily time series."""

from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.operators.joins import MAX_BROADCAST_ROWS, find_skewed_keys
from freshet.schemas import FORECAST_KEY, STEP_KEY

# Forecasts with more downloads than this are treated as skewed and filtered before aggregation.
_LOADS_PER_FORECAST = 16


def load_order_expr(loads: DataFrame) -> str:
    """Return the SQL expression that orders rows by load time, then by ``file_id`` if present."""
    return "struct(loaded_at, file_id)" if "file_id" in loads.columns else "loaded_at"


def get_latest_rows(loads: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Return ``columns`` from the latest load of each key, even where they are null.

    Rows that tie on load order are assumed to be duplicates. This uses an aggregate rather than a
    window, so each scan task emits one row per key, however often the key was downloaded.
    Downstream steps can therefore assume a series has at most one row per date or timestep.
    """
    load_order = load_order_expr(loads)
    return loads.groupBy(*keys).agg(
        *exprs(*(f"max_by({column}, {load_order}) AS {column}" for column in columns))
    )


def drop_superseded_loads(loads: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop superseded loads of skewed forecasts, i.e. those downloaded many times.

    Only keys and load times are aggregated; the full rows are filtered without a shuffle.
    Superseded loads of other forecasts remain, so the caller must still select the latest.
    """
    keys = [*STEP_KEY, *extra_keys]
    load_order = load_order_expr(loads)
    downloads = loads.selectExpr(*FORECAST_KEY, f"{load_order} AS download").distinct()
    skewed_keys = find_skewed_keys(downloads, FORECAST_KEY, _LOADS_PER_FORECAST)
    latest_loads = (
        loads.join(skewed_keys, FORECAST_KEY, "left_semi")
        .groupBy(*keys)
        .agg(*exprs(f"max({load_order}) AS newest", "count(*) AS n_loads"))
        .filter("n_loads > 1")
        .orderBy("n_loads", *keys, ascending=False)
        .limit(MAX_BROADCAST_ROWS)
    )
    joined = loads.join(latest_loads.hint("broadcast"), keys, "left")
    return joined.filter(f"newest IS NULL OR {load_order} = newest").select(
        *loads.columns
    )


def collect_sorted_samples(
    series: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    """Collect each key's values into an ascending array. Requires at most one row per key and day."""
    return series.groupBy(*keys).agg(
        *exprs(f"sort_array(collect_list({value})) AS {name}")
    )


def estimate_quantiles(
    df: DataFrame, keys: list[str], value: str, pcts: tuple[int, ...], accuracy: int
) -> DataFrame:
    """Return the exact count ``n`` and an approximate ``quantile`` per key and ``pct``.

    The rank error is at most ``n / accuracy``. Each task emits one small sketch per key, so skewed
    keys are safe.
    """
    fractions = ", ".join(f"{pct / 100}D" for pct in pcts)
    return (
        df.groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS n",
                f"percentile_approx({value}, array({fractions}), {accuracy}) AS q",
            )
        )
        .selectExpr("*", "posexplode(q) AS (i, quantile)")
        .selectExpr(
            *keys, f"array({', '.join(map(str, pcts))})[i] AS pct", "n", "quantile"
        )
    )


def asof_join_before_issue(
    df: DataFrame, series: DataFrame, value: str, name: str
) -> DataFrame:
    """As-of join each row to its station's last ``value`` in ``series`` before the issue date.

    Both sides are unioned and sorted once per station, to avoid joining a row to every earlier day.
    """
    timeline = df.selectExpr(
        "*", "issue_date AS day", "false AS is_reading"
    ).unionByName(
        series.selectExpr(
            "station_id", "flow_date AS day", "true AS is_reading", f"{value} AS {name}"
        ),
        allowMissingColumns=True,
    )
    (last_value,) = exprs(
        f"last({name}, true) OVER "
        "(PARTITION BY station_id ORDER BY day, is_reading ROWS UNBOUNDED PRECEDING)"
    )
    return (
        timeline.withColumn(name, last_value)
        .filter("NOT is_reading")
        .drop("day", "is_reading")
    )


def consecutive_run_id_expr(day: str, *keys: str) -> str:
    """Return a gaps-and-islands expression that identifies each run of consecutive days per key."""
    return f"unix_date({day}) - row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {day})"


def collect_distinct_periods(df: DataFrame, period: str) -> list:
    """Collect the sorted distinct values of a day, month or year expression to the driver.

    The result is small because it is bounded by the number of calendar periods.
    """
    return sorted(row[0] for row in df.selectExpr(period).distinct().collect())
