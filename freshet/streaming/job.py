"""Shared streaming infrastructure: file sources, checkpointing and exactly-once merges."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet import schemas
from freshet.functions import exprs
from freshet.operators.series import get_latest_rows
from freshet.session import materialize
from freshet.sources.store import DEFAULT_BUCKETS, Buckets, StoredTable

# Skew threshold: the maximum loads of one timestep shuffled to a task without pre-aggregation.
_MAX_LOADS_PER_STEP = 500_000


def _read_file_stream(
    spark: SparkSession, folder: str, schema: str, **options
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(folder)


def read_ensemble_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream ensemble rows from the Parquet files in a folder and its subfolders."""
    return _read_file_stream(spark, folder, schemas.ENSEMBLES, **options)


def read_stats_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream statistics rows from the Parquet files in a folder and its subfolders."""
    return _read_file_stream(spark, folder, schemas.STATS, **options)


def union_product_streams(ensembles: DataFrame, stats: DataFrame) -> DataFrame:
    """Union both streams, tagging rows with ``is_ensemble``, so that they share one checkpoint."""
    return ensembles.selectExpr("*", "true AS is_ensemble").unionByName(
        stats.selectExpr("*", "false AS is_ensemble"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier that is stable when Spark replays the batch after a restart."""

    query_id: str
    number: int

    def merge_once(
        self,
        table: StoredTable,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list[tuple]:
        """Merge this batch into a table exactly once and return the affected partitions.

        ``merge_fn`` must return one row per key, so the table grows with the number of keys rather
        than the number of batches. Only the affected partitions are read and overwritten.
        """
        return self._merge(
            table, batch_df, table.partitions_of(batch_df), merge_fn, rebalance=True
        )

    def merge_steps(self, table: StoredTable, batch_df: DataFrame) -> list[tuple]:
        """Upsert the latest load of each forecast timestep, with ``merge_once`` semantics.

        One shuffle both co-locates a timestep's loads and gives each task a range of issue dates
        to write. A batch with a heavily skewed timestep is deduplicated map-side first.
        """
        counts_df = materialize(
            batch_df.groupBy(*schemas.FORECAST_KEY, *exprs("hour(ts)")).count()
        )
        is_skewed = not counts_df.filter(f"count > {_MAX_LOADS_PER_STEP}").isEmpty()

        def repartition_and_deduplicate(loads: DataFrame) -> DataFrame:
            loads = get_latest_steps(loads) if is_skewed else loads
            return get_latest_steps(
                loads.repartitionByRange("issue_date", "reach_id", "ts")
            )

        return self._merge(
            table,
            batch_df,
            table.partitions_of(counts_df),
            repartition_and_deduplicate,
            rebalance=False,
        )

    def _merge(
        self,
        table: StoredTable,
        batch_df: DataFrame,
        partitions: list[tuple],
        merge_fn: Callable[[DataFrame], DataFrame],
        rebalance: bool,
    ) -> list[tuple]:
        if table.progress.get(self.query_id) != self.number:
            existing_df = table.read(partitions)
            merged_df = merge_fn(
                existing_df.unionByName(batch_df.select(*existing_df.columns))
            )
            table.replace(
                merged_df, partitions, {self.query_id: self.number}, rebalance
            )
        return partitions


def get_latest_steps(loads: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each forecast timestep."""
    return get_latest_rows(
        loads, schemas.STEP_KEY, *loads.drop(*schemas.STEP_KEY).columns
    )


class StreamJob(ABC):
    """Base class for restartable streaming jobs that store tables and a checkpoint in one folder.

    Large tables are bucketed by reach. The bucket count, ``n_buckets``, is fixed by the first run.
    """

    output: StoredTable

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEFAULT_BUCKETS
    ):
        self.spark, self.folder = spark, folder
        self._buckets = Buckets("reach_id", n_buckets)

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Combine the sources into a single stream with only the columns the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. Must be idempotent on replay after a failure at any point."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.select(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(*streams).awaitTermination()
        return self.output.read()

    def table(
        self, name: str, schema: str, partition_by: str | None = "issue_date"
    ) -> StoredTable:
        """Return a table stored under this job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def bucketed_table(
        self, name: str, schema: str, partition_by: str | None = "issue_date"
    ) -> StoredTable:
        """Return a table stored under this job's folder and bucketed by reach."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, self._buckets
        )

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(batch_df, Batch(str(query_id), number))
