"""Daily statistics, the latest outlook and high-flow alerts from a stream of statistics rows."""

from pyspark.sql import DataFrame, SparkSession

from freshet import schemas
from freshet.functions import exprs
from freshet.functions.units import nan_to_null
from freshet.operators import daily
from freshet.operators.joins import fan_out_to_stations, lookup_join
from freshet.schemas import FORECAST_KEY, STATISTICS, STEP_KEY
from freshet.session import materialize
from freshet.sources.store import DEFAULT_BUCKETS
from freshet.streaming.job import Batch, StreamJob

_FORECAST_KEY_SCHEMA = "reach_id BIGINT, issue_date DATE"
_STEP_SCHEMA = f"{_FORECAST_KEY_SCHEMA}, ts TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"


class DailyStats(StreamJob):
    """Maintains daily statistics for each forecast. A revised timestep replaces the old one."""

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, folder, n_buckets)
        self.steps = self.bucketed_table(
            "steps", f"{_STEP_SCHEMA}, {schemas.double_columns_ddl(STATISTICS)}"
        )
        self.output = self.bucketed_table(
            "days",
            f"{_FORECAST_KEY_SCHEMA}, flow_date DATE, lead_days INT, n_steps BIGINT, "
            f"{schemas.double_columns_ddl([*STATISTICS, 'flow_mean'])}",
        )

    def select(self, stats: DataFrame) -> DataFrame:
        return stats.drop("high_res")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        affected_partitions = batch.merge_steps(self.steps, batch_df)
        self.output.replace(
            daily.compute_daily_stats(self.steps.read(affected_partitions)),
            affected_partitions,
        )


class LatestOutlook(StreamJob):
    """Maintains each station's daily outlook from the latest non-empty forecast for its reach."""

    def __init__(
        self, stations: DataFrame, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(stations.sparkSession, folder, n_buckets)
        self._stations = stations
        self._daily = DailyStats(self.spark, folder, n_buckets)
        self.output = self.bucketed_table(
            "outlook",
            "station_id STRING, flow_date DATE, issue_date DATE, "
            "flow_min DOUBLE, flow_mean DOUBLE, flow_max DOUBLE, reach_id BIGINT",
            partition_by=None,
        )

    def select(self, stats: DataFrame) -> DataFrame:
        return self._daily.select(stats)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self._daily.apply(batch_df, batch)
        batch_keys_df = materialize(batch_df.select(*FORECAST_KEY).distinct())
        reaches_df = batch_keys_df.select("reach_id").distinct()
        affected_buckets = self.output.partitions_of(reaches_df)
        existing_df = self.output.read(affected_buckets)
        existing_keys_df = (
            existing_df.select(*FORECAST_KEY).distinct().join(reaches_df, "reach_id")
        )
        daily_df = self._days_to_search(existing_keys_df, batch_keys_df)
        latest_keys_df = (
            daily_df.join(reaches_df, "reach_id", "left_semi")
            .groupBy("reach_id")
            .agg(*exprs("max(issue_date) AS issue_date"))
        )
        updates_df = fan_out_to_stations(
            daily_df.join(latest_keys_df, FORECAST_KEY), self._stations
        )
        reach_flags_df = reaches_df.selectExpr("*", "true AS is_touched")
        flagged_df = fan_out_to_stations(
            reach_flags_df, self._stations, existing_df, keep_unmatched=True
        )
        unchanged_df = flagged_df.filter("is_touched IS NULL")
        self.output.replace(
            unchanged_df.unionByName(updates_df, allowMissingColumns=True),
            affected_buckets,
        )

    def _days_to_search(
        self, existing_keys_df: DataFrame, batch_keys_df: DataFrame
    ) -> DataFrame:
        """Read daily statistics, pruned to the partitions of published and incoming forecasts.

        Falls back to a full table scan only if a revision has emptied a published forecast.
        """
        table = self._daily.output
        daily_df = table.read(
            table.partitions_of(existing_keys_df.unionByName(batch_keys_df))
        )
        return (
            daily_df
            if existing_keys_df.join(daily_df, FORECAST_KEY, "left_anti").isEmpty()
            else table.read()
        )


class HighFlowAlerts(StreamJob):
    """Maintains one alert per forecast that exceeded its reach's ``level_cms`` in any download.

    State per timestep does not grow with repeated downloads: it tracks only the first load above
    the threshold and whether the latest load is above it.
    """

    def __init__(
        self, levels: DataFrame, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(levels.sparkSession, folder, n_buckets)
        self._levels = materialize(levels)
        self._n_levels = self._levels.count()
        self._steps = self.bucketed_table(
            "steps",
            f"{_STEP_SCHEMA}, level_cms DOUBLE, is_high BOOLEAN, high_at TIMESTAMP_NTZ, high_cms DOUBLE",
        )
        self.output = self.bucketed_table(
            "alerts",
            f"{_FORECAST_KEY_SCHEMA}, level_cms DOUBLE, raised_at TIMESTAMP_NTZ, first_high_ts TIMESTAMP_NTZ, "
            "peak_cms DOUBLE, withdrawn BOOLEAN",
        )

    def select(self, stats: DataFrame) -> DataFrame:
        return stats.selectExpr(
            *STEP_KEY, "loaded_at", f"{nan_to_null('flow_avg')} AS high_cms"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        with_thresholds_df = lookup_join(
            batch_df, self._levels, "reach_id", self._n_levels, "ts, loaded_at"
        )
        flagged_df = with_thresholds_df.filter("level_cms IS NOT NULL").selectExpr(
            "*",
            "coalesce(high_cms > level_cms, false) AS is_high",
            "if(high_cms > level_cms, loaded_at, NULL) AS high_at",
        )
        affected_partitions = batch.merge_once(self._steps, flagged_df, self._per_step)
        self.output.replace(
            self._alerts(self._steps.read(affected_partitions)), affected_partitions
        )

    @staticmethod
    def _per_step(flagged_df: DataFrame) -> DataFrame:
        return flagged_df.groupBy(*STEP_KEY).agg(
            *exprs(
                "max(loaded_at) AS loaded_at",
                "max_by(level_cms, loaded_at) AS level_cms",
                "max_by(is_high, loaded_at) AS is_high",
                "min(high_at) AS high_at",
                "min_by(high_cms, high_at) AS high_cms",
            )
        )

    @staticmethod
    def _alerts(steps_df: DataFrame) -> DataFrame:
        raised_at_expr = f"min(high_at) OVER (PARTITION BY {', '.join(FORECAST_KEY)})"
        return (
            steps_df.filter("high_at IS NOT NULL")
            .selectExpr("*", f"{raised_at_expr} AS raised_at")
            .groupBy(*FORECAST_KEY, "raised_at")
            .agg(
                *exprs(
                    "max_by(level_cms, loaded_at) AS level_cms",
                    "min(ts) FILTER (WHERE high_at = raised_at) AS first_high_ts",
                    "max(high_cms) FILTER (WHERE high_at = raised_at) AS peak_cms",
                    "NOT bool_or(is_high) AS withdrawn",
                )
            )
        )
