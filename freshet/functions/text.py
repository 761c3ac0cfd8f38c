"""Strict parsers for the unquoted CSV in provider responses and archive files.

Spark's casts accept padding, suffixes and partial dates. Such values indicate a corrupt file, so
each cell is validated against a regex before it is cast.
"""

from freshet.functions import let

NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def lines(body: str) -> str:
    """Split text on LF or CRLF and drop empty lines. Null input returns an empty array."""
    return (
        rf"array_remove(split(replace(coalesce({body}, ''), '\r\n', '\n'), '\n'), '')"
    )


def split_cells(line: str) -> str:
    """Split a line on commas without trimming whitespace."""
    return f"split({line}, ',')"


def count_cells(line: str) -> str:
    """Count the comma-separated cells in a line."""
    return f"(octet_length({line}) - octet_length(replace({line}, ',', '')) + 1)"


def parse_numbers_at(line: str, indexes: str) -> str:
    """Parse the cells at an array of indexes as doubles. Missing or invalid cells become null.

    Non-numeric cells are first replaced with NaN in a single pass, because each failed cast incurs
    the cost of an exception and 40% of the cells in a response are empty.
    """
    cleaned = rf"regexp_replace(concat(',', {line}), r',(?!{NUMBER_PATTERN}(?:,|\z))[^,]*+', ',NaN')"
    parsed = f"CAST({split_cells(f'substr({cleaned}, 2)')} AS ARRAY<DOUBLE>)"
    return let(
        "parsed",
        parsed,
        f"transform({indexes}, place -> nanvl(get(parsed, place), NULL))",
    )


def day(cell: str) -> str:
    """Parse a cell as a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return rf"if({cell} RLIKE r'^{_DATE_PATTERN}\z', try_cast({cell} AS DATE), NULL)"


def parse_utc_timestamp(cell: str) -> str:
    """Parse a cell as a ``yyyy-MM-dd HH:mm:ss+00:00`` timestamp, returning null if invalid."""
    return (
        rf"if({cell} RLIKE r'^{_DATE_PATTERN} \d\d:\d\d:\d\d\+00:00\z', "
        f"try_cast(substr({cell}, 1, 19) AS TIMESTAMP_NTZ), NULL)"
    )


def string_array(values: list[str]) -> str:
    """Build a SQL array of string literals. The values must not contain quotes."""
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"


def index_of(header: str, name: str) -> str:
    """Return a name's 0-based index in a header, or -1 if absent (``get`` returns null for -1)."""
    return f"int(array_position({header}, {name}) - 1)"


def indexes_of(header: str, names: str) -> str:
    """Apply ``index_of`` to each element of an array of names."""
    return let(
        "labels", header, f"transform({names}, name -> {index_of('labels', 'name')})"
    )
