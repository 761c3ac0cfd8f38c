"""Range-partition a corpus by document id into shards of roughly equal size."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs
from freshet.llm.batches import (
    Batches,
    find_run_bounds,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from freshet.session import materialize

# Caps the broadcast of shard boundaries at 32 MB. Shard size increases to stay within this limit.
MAX_SHARDS = 1 << 22

# Per-row overhead, so that empty texts also count towards the shard size.
_ROW_BYTES = 16
_ID_OR_LOWEST = f"coalesce(doc_id, {-(2**63)}L)"


def add_running_total(
    df: DataFrame, order: str, value_col: str
) -> tuple[DataFrame, int]:
    """Add ``before``, the exclusive running total of ``value_col`` by the unique column ``order``.

    Also returns the grand total. Range partitions are summed in parallel, and only one value per
    shuffle partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    sums = (
        partitioned.groupBy("part")
        .agg(F.sum(value_col).alias("total"))
        .toArrow()
        .sort_by("part")
    )
    offsets = lengths_to_offsets(sums["total"].to_numpy())
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"part": sums["part"], "base": offsets[:-1]})
    )
    local_sum = (
        f"sum({value_col}) OVER (PARTITION BY part ORDER BY {order}) - {value_col}"
    )
    joined = partitioned.join(F.broadcast(offsets_df), "part")
    return joined.selectExpr(*df.columns, f"base + {local_sum} AS before"), int(
        offsets[-1]
    )


def build_ordered_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``shard``, with each shard sorted within a single partition.

    Shards are numbered in ``doc_id`` order and are independent of the input partitioning.
    Null ids sort first, and ties are broken by ``text``.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    sizes = texts.groupBy(F.expr(_ID_OR_LOWEST).alias("doc_id")).agg(
        *exprs(f"sum(octet_length(text) + {_ROW_BYTES}L) AS size")
    )
    sizes, total_bytes = add_running_total(sizes, "doc_id", "size")
    shard_key = F.expr(f"before DIV {max(shard_bytes, -(-total_bytes // MAX_SHARDS))}")
    first_ids = (
        sizes.groupBy(shard_key)
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
        .toArrow()
    )
    bounds = spark.sparkContext.broadcast(np.sort(first_ids["doc_id"].to_numpy())[1:])

    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds.value, ids.to_numpy(), "right"), pa.int32()
        )

    n_partitions = min(
        len(first_ids) or 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded = texts.withColumn("shard", assign_shard(F.expr(_ID_OR_LOWEST)))
    return sharded.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", "doc_id", "text"
    )


def iter_shards(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Yield the id and batches of each shard in a partition of ``build_ordered_shards`` output."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in find_run_bounds(batch["shard"].to_numpy())
    )
    for shard_id, shard_batches in groupby(
        slices, lambda batch: batch["shard"][0].as_py()
    ):
        yield shard_id, slice_batches(shard_batches)
