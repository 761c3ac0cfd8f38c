"""SQL fragments and builders shared by the ``*_SQL`` query statements."""


def with_ctes(query: str, **ctes: str) -> str:
    """Prefix ``query`` with a WITH clause defining the given CTEs."""
    definitions = ",\n".join(f"{name} AS ({cte})" for name, cte in ctes.items())
    return f"WITH {definitions}\n{query}"


def latest_load_sql(table: str, key: str) -> str:
    """Build a query that deduplicates ``table`` by ``key``, keeping the latest ``loaded_at``."""
    return (
        f"SELECT * FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC) = 1"
    )


def nan_as_null(value: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def great_circle_km(left: str, right: str) -> str:
    """Build an expression for the haversine distance in km between rows of two table aliases."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.latitude - {right}.latitude) / 2) ** 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * sin(radians({left}.longitude - {right}.longitude) / 2) ** 2)))"""


HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
DECIMAL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NON_EMPTY_LINES = r"list_filter(regexp_split_to_array(coalesce(body, ''), '\r?\n'), lambda l: l <> '')"
