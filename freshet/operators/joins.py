"""Broadcast and salted joins for skewed join keys.

One lake outlet may serve a third of all stations. Adaptive query execution splits join partitions
with large inputs, but cannot detect a small input that produces a large output or is costly to run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs

# Row limit for broadcasting a narrow table (a few numbers or names per row).
MAX_BROADCAST_ROWS = 500_000
MAX_SALTED_KEYS = 100_000

STATIONS_PER_SHARD = 32
_LOOKUPS_PER_SHARD = 10_000


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def find_skewed_keys(df: DataFrame, keys: list[str], rows_per_shard: int) -> DataFrame:
    """Return a broadcast table of the most frequent keys that need sharding, with ``n_shards``."""
    return F.broadcast(
        df.groupBy(*keys)
        .agg(*exprs(f"int(ceil(count(*) / {rows_per_shard})) AS n_shards"))
        .filter("n_shards > 1")
        .orderBy(F.desc("n_shards"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


class _KeySalter:
    """Salts a table's skewed keys, splitting them into shards of roughly equal size.

    Only the most skewed keys are salted, which bounds the broadcast size. Any other key holds a
    negligible share of the rows and stays in one shard, so joining on the shard loses no matches.
    """

    def __init__(self, df: DataFrame, key: str, rows_per_shard: int):
        self._key = key
        self._crowded = find_skewed_keys(df, [key], rows_per_shard)

    def deal(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row to one ``shard`` of its key by hashing the ``salt_by`` columns."""
        return self._assign(df, f"pmod(hash({salt_by}), coalesce(n_shards, 1))")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``shard`` of its key."""
        return self._assign(df, "explode(sequence(0, coalesce(n_shards, 1) - 1))")

    def _assign(self, df: DataFrame, shard_expr: str) -> DataFrame:
        with_shard_counts = df.join(self._crowded, self._key, "left")
        return with_shard_counts.selectExpr(
            "* EXCEPT (n_shards)", f"{shard_expr} AS shard"
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, n_lookup_rows: int, salt_by: str
) -> DataFrame:
    """Left join a lookup table, using a broadcast join if it is small and a salted join if not."""
    if can_broadcast(n_lookup_rows):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(df, lookup_df, key, salt_by)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join a lookup table, spreading skewed keys across tasks by a hash of ``salt_by``."""
    salter = _KeySalter(df, key, _LOOKUPS_PER_SHARD)
    replicated_lookup = salter.copy(lookup_df).hint("merge")
    return (
        salter.deal(df, salt_by)
        .join(replicated_lookup, [key, "shard"], "left")
        .drop("shard")
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, n_keys: int, salt_by: str
) -> DataFrame:
    """Semi join on all columns of ``keys_df``, broadcasting it if small and salting otherwise."""
    if can_broadcast(n_keys):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
            *df.columns
        )
    key = f"struct({', '.join(keys_df.columns)}) AS listed_key"
    lookup_df = keys_df.selectExpr(key, "true AS is_listed").distinct()
    joined = salted_lookup_join(
        df.selectExpr("*", key), lookup_df, "listed_key", salt_by
    )
    return joined.filter("is_listed").select(*df.columns)


def fan_out_to_stations(
    reach_rows: DataFrame,
    stations: DataFrame,
    station_rows: DataFrame | None = None,
    *extra_join_keys: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each station to its reach's rows, salting skewed reaches to spread them across tasks.

    ``station_rows``, if given, are joined in place of ``stations``, also on ``extra_join_keys``.
    With ``keep_unmatched``, station rows with no matching reach row are kept, with nulls.
    """
    if station_rows is None:
        station_rows = stations.select("station_id", "reach_id")
    salter = _KeySalter(stations, "reach_id", STATIONS_PER_SHARD)
    # Force a sort-merge join: a broadcast join would fan out all replicas of a reach in one task.
    salted_stations = salter.deal(station_rows, "station_id").hint("merge")
    how = "right" if keep_unmatched else "inner"
    return (
        salter.copy(reach_rows)
        .join(salted_stations, ["reach_id", "shard", *extra_join_keys], how)
        .drop("shard")
    )


def count_stations_per_reach(stations: DataFrame) -> DataFrame:
    """Return ``n_stations`` for each reach with at least one station."""
    return stations.groupBy("reach_id").agg(*exprs("count(*) AS n_stations"))
