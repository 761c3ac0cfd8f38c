"""Incremental updates to the boundary table as downloads arrive."""

from pyspark.sql import DataFrame

from freshet import schemas
from freshet.plans.backfill import BoundaryStore
from freshet.plans.boundaries import Boundaries
from freshet.plans.inputs import Inputs
from freshet.sources.store import DEFAULT_BUCKETS
from freshet.streaming.job import Batch, StreamJob, union_product_streams


class ArchiveUpdate(StreamJob):
    """Upserts each timestep's latest load into two raw tables and rebuilds affected issue dates.

    The rebuild reuses the batch job's logic, so a forecast is published once its ensembles and
    statistics are consistent, and removed if a revision makes them inconsistent.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        curves: DataFrame | None = None,
        n_buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(inputs.spark, folder, n_buckets)
        self._inputs, self._curves = inputs, curves
        self.ensembles = self.bucketed_table("ensembles", schemas.ENSEMBLES)
        self.stats = self.bucketed_table("stats", schemas.STATS)
        self.store = BoundaryStore(inputs.spark, folder)
        self.output = self.store.boundary

    def select(self, ensembles: DataFrame, stats: DataFrame) -> DataFrame:
        return union_product_streams(ensembles, stats)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        affected_partitions = [
            *batch.merge_steps(self.ensembles, batch_df.filter("is_ensemble")),
            *batch.merge_steps(self.stats, batch_df.filter("NOT is_ensemble")),
        ]
        issue_dates = sorted({partition[0] for partition in affected_partitions})
        updated_inputs = self._inputs.replacing(
            ensembles=self.ensembles.read(issue_dates),
            stats=self.stats.read(issue_dates),
        )
        self.store.replace(Boundaries(updated_inputs, issue_dates, self._curves))
