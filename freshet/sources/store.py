"""Partitioned Parquet tables with atomic commits.

Spark's partition overwrite deletes before it renames, so a failure in between loses data. It also
cannot truncate a partition. Here each write goes to a new folder and becomes visible only once a
small commit file maps its partitions to that folder::

    table/_data/write=5f0c.../issue_date=2024-02-29/part-*.parquet
    table/_commits/00000007.json

The commit also records the job's progress, keeping data and progress consistent. A table supports
one writer at a time. Nothing is deleted: ``superseded`` lists what a retention policy may remove.
"""

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshet.session import create_empty_df
from freshet.sources.locations import Location

# Enough for a regional network. Increase it if one bucket of a partition exceeds a file or two.
DEFAULT_BUCKETS = 4


class Buckets(NamedTuple):
    """Hash bucketing on ``key``, so that updating a few keys rewrites only their buckets."""

    key: str
    count: int = DEFAULT_BUCKETS


class StoredTable:
    """A Parquet table with a declared schema, partitioned by a date or integer, buckets, or both.

    A partition is identified by a ``(value, bucket)`` tuple, or a 1-tuple if the table uses only
    one of the two. A partition value on its own selects all of its buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        buckets: Buckets | None = None,
    ):
        self.spark = spark
        # The underscore hides this from plain Parquet scans, which would mix live and stale rows.
        self._data = Location(spark, f"{path}/_data")
        self._commits = Location(spark, f"{path}/_commits")
        self._schema = StructType.fromDDL(schema)
        self._known = {
            "version": 0,
            "partitions": {},
            "progress": {},
            "buckets": buckets,
        }
        self._levels = {partition_by: partition_by} if partition_by else {}
        # An existing table keeps the bucket spec from its first write.
        if bucket_spec := self._head().get("buckets"):
            self._levels["bucket"] = "int(pmod(xxhash64({}), {}))".format(*bucket_spec)

    @property
    def progress(self) -> dict:
        """The progress metadata recorded by committed writes."""
        return self._head()["progress"]

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Collect the distinct partitions of ``df``, bounded by the number of dates and buckets."""
        return sorted(
            map(tuple, df.selectExpr(*self._levels.values()).distinct().collect())
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        manifest = self._head()["partitions"]
        paths = [
            f"{self._data.uri}/{write_dir}/{folder}"
            for folder in sorted(self._folders(partitions))
            for write_dir in manifest[folder]
        ]
        if not paths:
            return create_empty_df(self.spark, self._schema.toDDL())
        reader = self.spark.read.schema(self._schema).option("basePath", self._data.uri)
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        progress: dict | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        Disabling ``rebalance`` skips the shuffle: each task writes one file per partition it holds.
        """
        manifest = self._head()["partitions"]
        overwritten = self._folders(partitions)
        retained = {
            folder: write_dirs
            for folder, write_dirs in manifest.items()
            if folder not in overwritten
        }
        self._commit(df, retained, progress, rebalance)

    def append(self, df: DataFrame, progress: dict | None = None) -> None:
        """Append rows without rewriting existing data."""
        self._commit(df, dict(self._head()["partitions"]), progress)

    def append_unseen(
        self,
        df: DataFrame,
        keys: list[str],
        partitions: Iterable,
        progress: dict | None = None,
    ) -> None:
        """Append only rows whose keys are not in the given partitions, so reruns are idempotent."""
        self.append(df.join(self.read(partitions), keys, "left_anti"), progress)

    def superseded(self) -> list[str]:
        """List folders with no live rows. They are safe to delete while no job uses the table."""
        manifest = self._head()["partitions"]
        write_dirs = [name for name in self._data.names() if name.startswith("write=")]
        unreferenced = []
        for write_dir in sorted(write_dirs):
            live = {
                folder
                for folder, live_write_dirs in manifest.items()
                if write_dir in live_write_dirs
            }
            stale = [
                f"{write_dir}/{folder}"
                for folder in self._written(write_dir)
                if folder not in live
            ]
            unreferenced += stale if live else [write_dir]
        return [f"{self._data.uri}/{folder}" for folder in unreferenced]

    def _folders(self, partitions: Iterable | None) -> set[str]:
        """Return the committed partition folders matching ``partitions``, or all if it is None."""
        manifest = self._known["partitions"]
        if partitions is None:
            return set(manifest)
        partition_values = (
            spec if isinstance(spec, tuple) else (spec,) for spec in partitions
        )
        requested = {
            "/".join(map("{}={}".format, self._levels, values))
            for values in partition_values
        }
        return {
            folder
            for folder in manifest
            if {folder, folder.partition("/")[0]} & requested
        }

    def _head(self) -> dict:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        version, step = self._known["version"], 1
        while step:
            if self._commits.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known["version"]:
            self._known = json.loads(self._commits.read_text(_commit_name(version)))
        return self._known

    def _commit(
        self,
        df: DataFrame,
        manifest: dict,
        progress: dict | None,
        rebalance: bool = True,
    ) -> None:
        write_dir = f"write={uuid.uuid4()}"
        column_exprs = {name: name for name in self._schema.names} | self._levels
        df = df.selectExpr(
            *(f"{expr} AS {name}" for name, expr in column_exprs.items())
        )
        if self._levels and rebalance:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df = df.hint("rebalance", *self._levels)
        df.write.partitionBy(*self._levels).parquet(f"{self._data.uri}/{write_dir}")
        for folder in self._written(write_dir):
            manifest[folder] = [*manifest.get(folder, []), write_dir]
        commit = self._known | {
            "version": self._known["version"] + 1,
            "partitions": manifest,
            "progress": self._known["progress"] | (progress or {}),
        }
        self._commits.create_text(_commit_name(commit["version"]), json.dumps(commit))
        self._known = commit

    def _written(self, write_dir: str) -> list[str]:
        """List the partition folders under ``write_dir``."""
        depth = len(self._levels)
        names = self._data.names(write_dir, depth) if depth else [""]
        return sorted(name for name in names if name.count("=") == depth)


def _commit_name(version: int) -> str:
    return f"{version:08d}.json"
