"""Ingestion monitoring: forecast readiness and hourly download metrics."""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions import exprs
from freshet.functions.dates import by_end_of_issue_date, hour_start, utc_day
from freshet.functions.members import is_usable
from freshet.operators.downloads import DOWNLOAD_KEY
from freshet.operators.series import collect_distinct_periods
from freshet.schemas import FORECAST_KEY
from freshet.streaming.job import Batch, StreamJob, union_product_streams


class IssueReadiness(StreamJob):
    """Tracks when each forecast's ensembles and statistics first arrived and if both were on time.

    Arrival times are merged by taking the minimum, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.output = self.table(
            "readiness",
            "reach_id BIGINT, issue_date DATE, ensembles_at TIMESTAMP_NTZ, stats_at TIMESTAMP_NTZ, "
            "ready_at TIMESTAMP_NTZ, status STRING",
        )

    def select(self, ensembles: DataFrame, stats: DataFrame) -> DataFrame:
        return union_product_streams(ensembles, stats).selectExpr(
            *FORECAST_KEY,
            "if(is_ensemble, loaded_at, NULL) AS ensembles_at",
            "if(is_ensemble, NULL, loaded_at) AS stats_at",
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        issue_dates = collect_distinct_periods(batch_df, "issue_date")
        merged_df = (
            batch_df.unionByName(
                self.output.read(issue_dates).select(*batch_df.columns)
            )
            .groupBy(*FORECAST_KEY)
            .agg(
                *exprs("min(ensembles_at) AS ensembles_at", "min(stats_at) AS stats_at")
            )
            .selectExpr(
                "*",
                """if(ensembles_at IS NULL OR stats_at IS NULL, NULL,
                      greatest(ensembles_at, stats_at))
                   AS ready_at""",
                f"""CASE WHEN ready_at IS NULL THEN 'waiting'
                         WHEN {by_end_of_issue_date("ready_at")} THEN 'on_time'
                         ELSE 'late' END AS status""",
            )
        )
        self.output.replace(merged_df, issue_dates)


class LoadMonitor(StreamJob):
    """Maintains exact hourly counts of ensemble rows, downloads and reaches.

    A download may span several micro-batches, so counts are stored per download and rolled up
    into hourly totals for the affected dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = "n_rows BIGINT, n_unusable BIGINT"
        self._downloads = self.table(
            "downloads",
            f"reach_id BIGINT, issue_date DATE, loaded_at TIMESTAMP_NTZ, {counts_ddl}, load_date DATE",
            "load_date",
        )
        self.output = self.table(
            "hours",
            f"hour_start TIMESTAMP_NTZ, {counts_ddl}, n_downloads BIGINT, n_late BIGINT, "
            "n_reaches BIGINT, load_date DATE",
            "load_date",
        )

    def select(self, ensembles: DataFrame) -> DataFrame:
        return ensembles.selectExpr(*DOWNLOAD_KEY, f"{is_usable('flows')} AS usable")

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts_df = batch_df.selectExpr(
            "*",
            "1L AS n_rows",
            "bigint(NOT usable) AS n_unusable",
            f"{utc_day('loaded_at')} AS load_date",
        )
        affected_partitions = batch.merge_once(
            self._downloads, counts_df, self._per_download
        )
        self.output.replace(
            self._hours(self._downloads.read(affected_partitions)), affected_partitions
        )

    @staticmethod
    def _per_download(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*DOWNLOAD_KEY, "load_date").agg(
            *exprs(*_sum_expressions())
        )

    @staticmethod
    def _hours(downloads_df: DataFrame) -> DataFrame:
        late_count_expr = f"count_if(NOT {by_end_of_issue_date('loaded_at')}) AS n_late"
        hour_expr = f"{hour_start('loaded_at')} AS hour_start"
        return (
            downloads_df.groupBy("load_date", *exprs(hour_expr), "reach_id")
            .agg(
                *exprs(*_sum_expressions(), "count(*) AS n_downloads", late_count_expr)
            )
            .groupBy("load_date", "hour_start")
            .agg(
                *exprs(
                    *_sum_expressions("n_downloads", "n_late"), "count(*) AS n_reaches"
                )
            )
        )


def _sum_expressions(*extra_columns: str) -> list[str]:
    return [
        f"sum({column}) AS {column}"
        for column in ("n_rows", "n_unusable", *extra_columns)
    ]
