"""Incremental loads of the stored gauge history, the stored simulation and the simulation cache.

Each table commits one calendar month of loads at a time, along with that month's fingerprint. A
run therefore resumes at the first unprocessed month, and reprocesses a month only if it changed.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from freshet.functions import exprs
from freshet.functions.dates import in_month, month_start
from freshet.functions.units import nan_to_null
from freshet.sources.store import DEFAULT_BUCKETS, Buckets, StoredTable

_CACHE_KEY = ["reach_id", "flow_date"]
_CACHE_SCHEMA = "reach_id BIGINT, flow_date DATE, flow_cms DOUBLE, cached_at TIMESTAMP_NTZ, flow_year INT"
_FLOW_YEAR = "year(flow_date) AS flow_year"


class SeriesSpec(NamedTuple):
    """The definition of a daily series: its key column, that column's type, and the flow column."""

    owner: str
    owner_type: str
    flow: str

    def table(
        self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS
    ) -> StoredTable:
        """Return the table of each day's latest load, partitioned by year and bucketed by series."""
        schema = (
            f"{self.owner} {self.owner_type}, flow_date DATE, {self.flow} DOUBLE, "
            "loaded_at TIMESTAMP_NTZ, first_loaded_at TIMESTAMP_NTZ, loads MAP<DATE, BIGINT>, "
            "flow_year INT"
        )
        return StoredTable(
            spark, path, schema, "flow_year", Buckets(self.owner, n_buckets)
        )

    def merge(self, loads: DataFrame, table: StoredTable) -> None:
        """Upsert downloads, rewriting only the partitions affected by each month's loads."""
        for batch, partitions, progress in _iter_pending_loads(loads, table):
            table.replace(
                self._merged(table.read(partitions), batch), partitions, progress
            )

    def _merged(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge one month's batch. Loads are counted per month to keep the merge idempotent."""
        join_keys = [self.owner, "flow_date"]
        updates = batch.groupBy(*join_keys).agg(
            *exprs(
                f"{nan_to_null(f'max_by({self.flow}, loaded_at)')} AS new_flow",
                "max(loaded_at) AS last_at",
                "min(loaded_at) AS first_at",
                f"map({month_start('max(loaded_at)')}, count(DISTINCT loaded_at)) AS new_loads",
            )
        )
        merged_loads = "map_zip_with(loads, new_loads, (month, before, now) -> greatest(before, now))"
        return stored.join(updates, join_keys, "full").selectExpr(
            *join_keys,
            f"if(last_at IS NULL OR last_at <= loaded_at, {self.flow}, new_flow) AS {self.flow}",
            "greatest(loaded_at, last_at) AS loaded_at",
            "least(first_loaded_at, first_at) AS first_loaded_at",
            f"coalesce({merged_loads}, loads, new_loads) AS loads",
            _FLOW_YEAR,
        )


OBSERVED = SeriesSpec("file_name", "STRING", "flow_cmd")
SIMULATED = SeriesSpec("reach_id", "BIGINT", "flow_cms")


def _iter_pending_loads(
    loads: DataFrame, table: StoredTable
) -> Iterator[tuple[DataFrame, list, dict]]:
    """Yield the rows, partitions and progress of each new or changed load month, oldest first."""
    loads = loads.filter("flow_date IS NOT NULL")
    fingerprints = loads.groupBy(*exprs(f"{month_start('loaded_at')} AS month")).agg(
        *exprs("concat(count(*), ' rows, digest ', sum(bigint(hash(*)))) AS state")
    )
    for month, fingerprint in sorted(fingerprints.collect()):
        if table.progress.get(str(month)) != fingerprint:
            batch = loads.filter(in_month("loaded_at", month)).selectExpr(
                "*", _FLOW_YEAR
            )
            yield batch, table.partitions_of(batch), {str(month): fingerprint}


def refresh_history(observed: DataFrame, path: str) -> DataFrame:
    """Upsert gauge downloads, keeping each day's latest load, and return the stored history."""
    table = OBSERVED.table(observed.sparkSession, path)
    OBSERVED.merge(observed, table)
    return table.read().selectExpr(
        "* EXCEPT (loads, flow_year)",
        "aggregate(map_values(loads), 0L, (a, b) -> a + b) AS n_loads",
    )


def sync_simulation_cache(simulated: DataFrame, path: str | None) -> DataFrame:
    """Append the earliest load of each uncached reach and day, and return the cache.

    Cached rows are immutable. Without a ``path`` the same rows are returned and nothing is stored.
    """
    if path is None:
        return _get_earliest_loads(simulated)
    table = StoredTable(simulated.sparkSession, path, _CACHE_SCHEMA, "flow_year")
    for batch, years, progress in _iter_pending_loads(simulated, table):
        earliest_loads = _get_earliest_loads(batch).selectExpr("*", _FLOW_YEAR)
        table.append_unseen(earliest_loads, _CACHE_KEY, years, progress)
    return table.read().drop("flow_year")


def _get_earliest_loads(simulated: DataFrame) -> DataFrame:
    return simulated.groupBy(*_CACHE_KEY).agg(
        *exprs(
            f"{nan_to_null('min_by(flow_cms, loaded_at)')} AS flow_cms",
            "min(loaded_at) AS cached_at",
        )
    )
