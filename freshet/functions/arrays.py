"""Per-row statistics over numeric arrays. ``sorted_values`` must be in ascending order."""

from freshet.functions import let


def total(values: str, term: str = "v") -> str:
    """Sum ``term`` over the array, where ``term`` refers to each element as ``v``."""
    return f"aggregate({values}, 0D, (running, v) -> running + {term})"


def mean(values: str, term: str = "v") -> str:
    """Return the mean of ``term`` over the array, or null if the array is empty."""
    return f"try_divide({total(values, term)}, size({values}))"


def variance(values: str, mean_col: str) -> str:
    """Return the population variance, using the precomputed mean in ``mean_col``."""
    return mean(values, f"(v - {mean_col}) * (v - {mean_col})")


def count_where(values: str, condition: str) -> str:
    """Count the elements ``v`` that satisfy ``condition``."""
    return f"bigint(size(filter({values}, v -> {condition})))"


def elementwise_sum(arrays: str, term: str = "v") -> str:
    """Sum an array of arrays element-wise. Shorter arrays contribute nothing past their length."""
    return (
        f"aggregate({arrays}, CAST(array() AS ARRAY<DOUBLE>), (sums, line) -> "
        f"zip_with(sums, line, (running, v) -> coalesce(running, 0D) + coalesce({term}, 0D)))"
    )


def elementwise_max(arrays: str) -> str:
    """Return the element-wise maximum of an array of arrays, with a lower bound of 0."""
    return (
        f"aggregate({arrays}, CAST(array() AS ARRAY<DOUBLE>), (tops, line) -> "
        "zip_with(tops, line, (top, v) -> greatest(top, v, 0D)))"
    )


def last_per_key(keys: str, values: str) -> str:
    """Zip parallel arrays into structs, keeping the last value for each non-null key."""
    entries = f"sort_array(transform({keys}, (key, i) -> struct(key, i)))"
    last_entries = "filter(entries, (e, n) -> e.key IS NOT NULL AND NOT e.key <=> get(entries, n + 1).key)"
    return f"transform({let('entries', entries, last_entries)}, e -> (e.key, {values}[e.i]))"


def percentile(sorted_values: str, pct: int | str) -> str:
    """Return the exact percentile, linearly interpolated at position ``(n - 1) * pct / 100``.

    The position uses integer arithmetic and interpolation is skipped between equal neighbours, so
    ties in the data remain exact ties in the result.
    """
    position = f"(size({sorted_values}) - 1L) * ({pct})"
    low = f"get({sorted_values}, int({position} div 100))"
    high = f"get({sorted_values}, int(({position} + 99) div 100))"
    return f"if({low} = {high}, {low}, {low} + ({high} - {low}) * ({position} % 100 / 100))"


def quantiles(sorted_values: str, segments: int) -> str:
    """Return ``segments + 1`` evenly spaced exact quantiles, from the minimum to the maximum."""
    positions = (
        f"transform(sequence(0L, {segments}L), i -> i * (size({sorted_values}) - 1))"
    )
    low = f"{sorted_values}[p div {segments}L]"
    high = f"{sorted_values}[(p + {segments - 1}L) div {segments}L]"
    interpolated = f"{low} + ({high} - {low}) * (p % {segments}L / {segments}D)"
    return f"transform({positions}, p -> nanvl({interpolated}, {low}))"


def nearest_rank_percentile(sorted_values: str, pct: int) -> str:
    """Return the smallest element with at least ``pct`` percent of the elements at or below it."""
    return f"get({sorted_values}, int((bigint(size({sorted_values})) * {pct} + 99) div 100) - 1)"


def count_below(sorted_values: str, value: str, inclusive: bool = False) -> str:
    """Count the elements below ``value`` (or equal to it if ``inclusive``) using binary search."""
    candidate = "found + shiftleft(1, bit)"
    return (
        f"aggregate(sequence(int(log2(size({sorted_values}) + 1)), 0, -1), 0, (found, bit) -> "
        f"if(get({sorted_values}, {candidate} - 1) {'<=' if inclusive else '<'} {value}, {candidate}, found))"
    )
