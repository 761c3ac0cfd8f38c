"""Expressions for ensemble members, stored as one array per timestep or day.

``flows`` is the raw downloaded array, with member n at 1-based position n. ``members`` is the same
array without the high-resolution run.
"""

from freshet.functions.arrays import elementwise_sum
from freshet.functions.units import clip_negative, nan_to_null, to_cmd
from freshet.schemas import HIGH_RES_MEMBER


def without_high_res(flows: str) -> str:
    """Remove the high-resolution run from an array of any length."""
    before = f"slice({flows}, 1, {HIGH_RES_MEMBER - 1})"
    after = f"slice({flows}, {HIGH_RES_MEMBER + 1}, size({flows}))"
    return f"if(size({flows}) > {HIGH_RES_MEMBER}, concat({before}, {after}), {before})"


def high_res(flows: str) -> str:
    """Return the high-resolution run's value, or null if it is absent, null or NaN."""
    return nan_to_null(f"get({flows}, {HIGH_RES_MEMBER - 1})")


def member_number(index: str) -> str:
    """Convert a 0-based index into ``members`` to its ensemble member number."""
    return f"({index} + if({index} < {HIGH_RES_MEMBER - 1}, 1, 2))"


def is_complete(members: str) -> str:
    """Check whether the array is non-empty and contains no nulls or NaNs."""
    # array_contains returns null, not false, if the array contains a null but no NaN.
    return f"coalesce(size({members}) > 0 AND NOT array_contains({members}, double('NaN')), false)"


def is_usable(flows: str) -> str:
    """Check whether a raw timestep is complete, ignoring the high-resolution run."""
    return is_complete(without_high_res(flows))


def nans_to_null(flows: str) -> str:
    """Replace NaN elements with null, skipping arrays that contain no NaNs."""
    replaced = f"transform({flows}, v -> {nan_to_null('v')})"
    return f"if(array_contains({flows}, double('NaN')), {replaced}, {flows})"


def daily_means(timesteps: str) -> str:
    """Return each member's daily mean in m3/d from timesteps in m3/s, clipping negatives to 0.

    Each mean is unweighted and includes only the timesteps whose array contains that member.
    """
    # Fast path: nearly all days have equal-length arrays and no negatives, halving per-value work.
    is_regular = f"size(step) = size({timesteps}[0]) AND array_min(step) >= 0"
    use_fast_path = (
        f"size({timesteps}) > 0 AND forall({timesteps}, step -> {is_regular})"
    )
    fast_sums = (
        f"aggregate(slice({timesteps}, 2, size({timesteps})), {timesteps}[0], "
        "(sums, step) -> zip_with(sums, step, (s, v) -> s + v))"
    )
    clipped_sums = elementwise_sum(timesteps, clip_negative("v"))
    timestep_count = f"aggregate({timesteps}, 0, (n, step) -> n + int(size(step) > i))"
    return (
        f"if({use_fast_path}, transform({fast_sums}, s -> {to_cmd(f'abs(s) / size({timesteps})')}), "
        f"transform({clipped_sums}, (s, i) -> {to_cmd(f's / {timestep_count}')}))"
    )
