"""Flow unit conversion, missing value handling and clipping."""

SECONDS_PER_DAY = 86400


def to_cmd(cms: str) -> str:
    """Convert m3/s to m3/d."""
    return f"({SECONDS_PER_DAY} * ({cms}))"


def to_cms(cmd: str) -> str:
    """Convert m3/d to m3/s."""
    return f"(({cmd}) / {SECONDS_PER_DAY})"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return f"nanvl({value}, NULL)"


def all_present(*values: str) -> str:
    """Check that none of the values is null or NaN."""
    conditions = (f"{value} IS NOT NULL AND NOT isnan({value})" for value in values)
    return f"({' AND '.join(conditions)})"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('Infinity'), false)"


def clip_negative(value: str) -> str:
    """Clip negative flows to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} <= 0, 0D, {value})"
