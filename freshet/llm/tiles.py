"""Partition the pairwise comparisons of an arbitrarily large pool into cells of bounded size."""

from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.operators.joins import salted_lookup_join

CELL_KEY = ("pool", "first_tile", "second_tile")


def replicate_to_cells(members: DataFrame, id_col: str, tile_size: int) -> DataFrame:
    """Assign each member a ``tile`` in its ``pool`` and replicate it to every cell of that tile.

    The ``size`` values in a tile sum to roughly ``tile_size``. Two members of a pool are compared
    in exactly one cell if at least one is a ``probe``, and never otherwise. A cell, identified by
    ``CELL_KEY``, compares its two tiles, or the pairs within the tile if both are the same.
    """
    tile_counts = members.groupBy("pool").agg(
        *exprs(
            f"int(ceil(sum(if(probe, size, 0)) / {tile_size})) AS n_probing",
            f"int(ceil(sum(if(probe, 0, size)) / {tile_size})) AS n_resting",
        )
    )
    id_hash = f"xxhash64({id_col})"
    joined = salted_lookup_join(members, tile_counts, "pool", id_col).filter(
        "n_probing > 0"
    )
    return joined.selectExpr(
        *members.columns,
        f"int(if(probe, pmod({id_hash}, n_probing), n_probing + pmod({id_hash}, n_resting))) AS tile",
        "explode(sequence(0, n_probing + if(probe, n_resting, 0) - 1)) AS partner",
    ).selectExpr(
        "* EXCEPT (partner, probe, size)",
        "least(tile, partner) AS first_tile",
        "greatest(tile, partner) AS second_tile",
    )
