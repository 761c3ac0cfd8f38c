"""Scenario reduction by fast forward selection (Heitsch and Römisch, 2003)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.functions.members import member_number
from freshet.schemas import FORECAST_KEY

# Relative tolerance within which costs or distances are treated as equal.
_TIE_TOLERANCE = 1e-9

_SELECTION_SCHEMA = (
    "reach_id BIGINT, issue_date DATE, pick_order INT, position INT, weight DOUBLE"
)


def reduce_scenarios(member_days: DataFrame, n_scenarios: int = 5) -> DataFrame:
    """Select up to ``n_scenarios`` representative members for each forecast.

    Each is weighted by the fraction of members nearest to it. Only members with a value on every
    day are considered. Each forecast is a small days-by-members matrix, regardless of table size.
    """
    return (
        member_days.groupBy(*FORECAST_KEY)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(flow_date, members))).members AS days"
            )
        )
        .mapInPandas(partial(_reduce_batches, n_scenarios), _SELECTION_SCHEMA)
        .selectExpr(
            *FORECAST_KEY,
            "pick_order",
            f"{member_number('position')} AS member",
            "weight",
        )
    )


def _reduce_batches(
    n_scenarios: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (reach_id, issue_date, rank, position, weight)
            for reach_id, issue_date, days in batch.itertuples(index=False)
            for rank, (position, weight) in enumerate(
                _select_scenarios(days, n_scenarios), start=1
            )
        ]
        yield pd.DataFrame(
            rows, columns=[*FORECAST_KEY, "pick_order", "position", "weight"]
        )


def _select_scenarios(
    days: np.ndarray, n_scenarios: int
) -> Iterator[tuple[int, float]]:
    """Return the index and weight of each selected member, in selection order."""
    n_members = min(map(len, days))
    flows = np.stack([day[:n_members] for day in days])
    dist = np.abs(flows[:, :, None] - flows[:, None, :]).sum(axis=0)

    selected = []
    min_dist = np.full(n_members, np.inf)
    for _ in range(min(n_scenarios, n_members)):
        remaining = np.setdiff1d(np.arange(n_members), selected)
        best = remaining[
            _argmin_with_tolerance(np.minimum(dist[remaining], min_dist).sum(axis=1))
        ]
        selected.append(best)
        min_dist = np.minimum(min_dist, dist[best])
    cluster_sizes = np.bincount(
        _argmin_with_tolerance(dist[selected]), minlength=len(selected)
    )
    return zip(selected, cluster_sizes / n_members)


def _argmin_with_tolerance(values: np.ndarray) -> np.ndarray:
    """Return the first index along axis 0 whose value is within tolerance of the minimum."""
    return np.argmax(values <= values.min(axis=0) * (1 + _TIE_TOLERANCE), axis=0)
