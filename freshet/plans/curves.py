"""Store bias curves and refresh them incrementally as the history changes."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import in_month, month_start
from freshet.operators import bias
from freshet.operators.history import get_station_observations, get_valid_simulation
from freshet.operators.joins import fan_out_to_stations, semi_join
from freshet.operators.series import collect_distinct_periods
from freshet.plans.inputs import Inputs
from freshet.session import materialize
from freshet.sources.store import StoredTable

# The sources a curve was fitted from. A curve is stale once its station's file or reach changes.
_LINEAGE_COLUMNS = ["station_id", "reach_id", "file_name"]

_SCHEMA = (
    "station_id STRING, cal_month INT, reach_id BIGINT, file_name STRING, "
    "knots ARRAY<INT>, sim ARRAY<DOUBLE>, obs ARRAY<DOUBLE>, refitted BOOLEAN"
)


def get_curve_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the curve table, partitioned by calendar month."""
    return StoredTable(spark, path, _SCHEMA, "cal_month")


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored curves. ``refitted`` flags those fitted by the latest write."""
    table = get_curve_table(spark, path)
    is_rewritten = F.col("cal_month").isin(table.progress.get("rewritten_months", []))
    return table.read().withColumn("refitted", F.col("refitted") & is_rewritten)


def store_curves(inputs: Inputs, path: str) -> DataFrame:
    """Fit all curves, overwrite the curve table, and return the stored curves."""
    fitted = inputs.curves.selectExpr("*", "true AS refitted")
    get_curve_table(inputs.spark, path).replace(
        fitted, None, {"rewritten_months": list(range(1, 13))}
    )
    return read_curves(inputs.spark, path)


def get_latest_load_month(inputs: Inputs) -> dt.date | None:
    """Return the first day of the latest load month across observed and simulated history."""
    load_times = (
        inputs["observed"]
        .select("loaded_at")
        .union(inputs["simulated"].select("loaded_at"))
    )
    return load_times.selectExpr(month_start("max(loaded_at)")).first()[0]


def refresh_curves(
    inputs: Inputs, path: str, *load_months: dt.date, progress: dict | None = None
) -> DataFrame:
    """Refit only the station months affected by the history loaded in ``load_months``.

    ``inputs`` must hold the full history, including those loads. A station with no stored curve for
    its current file and reach is fitted for all months. Each affected curve is fully replaced, or
    deleted if too few values remain. Only the affected calendar month partitions are rewritten.
    """
    table = get_curve_table(inputs.spark, path)
    gauges = materialize(
        inputs.gauges.filter("file_name IS NOT NULL").select(*_LINEAGE_COLUMNS)
    )
    stored = table.read()
    is_new = " OR ".join(
        ["false", *(in_month("loaded_at", month) for month in load_months)]
    )

    def get_updated_months(table_name: str, key: str) -> DataFrame:
        return (
            inputs[table_name].filter(is_new).selectExpr(key, bias.CAL_MONTH).distinct()
        )

    refit_keys = materialize(
        gauges.join(stored, _LINEAGE_COLUMNS, "left_anti")
        .selectExpr("*", "explode(sequence(1, 12)) AS cal_month")
        .unionByName(
            gauges.join(get_updated_months("observed", "file_name"), "file_name")
        )
        .unionByName(
            fan_out_to_stations(
                get_updated_months("simulated", "reach_id"), gauges, gauges
            )
        )
        .distinct()
    )
    n_refit_keys = refit_keys.count()

    def filter_for_refit(df: DataFrame, key: str) -> DataFrame:
        month_keys = refit_keys.select(key, "cal_month")
        matched = semi_join(
            df.selectExpr("*", bias.CAL_MONTH), month_keys, n_refit_keys, "flow_date"
        )
        return matched.drop("cal_month")

    # Filter raw rows before deduplicating by latest load, so only the months to refit are aggregated.
    observations = get_station_observations(
        gauges, filter_for_refit(inputs["observed"], "file_name")
    )
    simulation = get_valid_simulation(filter_for_refit(inputs["simulated"], "reach_id"))
    refitted = materialize(
        bias.fit_curves(
            filter_for_refit(observations, "station_id"), simulation, gauges
        )
    )

    unchanged = stored.join(gauges, _LINEAGE_COLUMNS, "left_semi").join(
        refit_keys, bias.CURVE_KEY, "left_anti"
    )
    stale_keys = stored.select(*bias.CURVE_KEY).subtract(
        unchanged.select(*bias.CURVE_KEY)
    )
    months = collect_distinct_periods(
        stale_keys.union(refitted.select(*bias.CURVE_KEY)), "cal_month"
    )
    table.replace(
        unchanged.filter(F.col("cal_month").isin(months))
        .withColumn("refitted", F.lit(False))
        .unionByName(refitted.withColumn("refitted", F.lit(True))),
        months,
        (progress or {}) | {"rewritten_months": months},
    )
    return read_curves(inputs.spark, path)
