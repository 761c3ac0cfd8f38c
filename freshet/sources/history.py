"""Reader for a folder of gauge history CSV files, one per station.

Columns are matched by header name, case-insensitively and in any order. Extra columns are ignored.
Each file requires a date column and a flow column in m3/d. The optional ``loaded_at`` column holds
the UTC download time and defaults to the file's modification time.
"""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions import text
from freshet.functions.dates import instant_to_utc
from freshet.functions.names import HISTORY_SUFFIX
from freshet.sources.files import list_files, load_bodies
from freshet.sources.locations import Location

# Maps each column to its SQL type and a regex of accepted header names.
COLUMNS = {
    "flow_date": ("DATE", "flow_date|date|datetime"),
    "flow_cmd": ("DOUBLE", "flow|.*flow_cmd"),
    "loaded_at": ("TIMESTAMP_NTZ", "loaded_at"),
}

_PROBLEM_EXPR = """
    CASE WHEN header IS NULL THEN 'empty'
         WHEN size(flow_date_places) = 0 THEN 'no_date_column'
         WHEN size(flow_cmd_places) = 0 THEN 'no_flow_column'
         WHEN size(flow_date_places) + size(flow_cmd_places) > 2 THEN 'ambiguous_columns' END"""


def read_history_folder(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Gauge readings from the files in ``folder`` whose names end in ``FLOW_cmd.csv``.

    Subfolders, which may hold backups under the same names, count only if ``recursive``. A line
    without a readable day is no reading. A file that ``unfit_history_files`` lists gives one row
    without day or flow, so that its station does not fall back on another file.
    """
    cast_exprs = (
        f"try_cast(nullif(get(cells, get({name}_places, 0)), '') AS {data_type}) AS {name}"
        for name, (data_type, _) in COLUMNS.items()
    )
    data_lines = "if(problem IS NULL, slice(lines, 2, size(lines)), array(''))"
    return (
        _load_history_files(spark, folder, recursive)
        .selectExpr("* EXCEPT (body, lines)", f"explode({data_lines}) AS line")
        .selectExpr("*", f"{_split_csv_line('line')} AS cells")
        .selectExpr(
            "file_name",
            "file_time",
            "problem",
            f"inline(array(({', '.join(cast_exprs)})))",
        )
        .filter("flow_date IS NOT NULL OR problem IS NOT NULL")
        .selectExpr(
            "file_name",
            "flow_date",
            "flow_cmd",
            f"coalesce(loaded_at, {instant_to_utc('file_time')}) AS loaded_at",
        )
    )


def find_invalid_history_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Return the ``file_path``, ``problem`` and ``header`` of each unparseable history file."""
    invalid_files = _load_history_files(spark, folder, recursive).filter(
        "problem IS NOT NULL"
    )
    return invalid_files.select("file_path", "problem", "header")


def _split_csv_line(line: str) -> str:
    """Build an expression that splits a CSV line into unquoted fields, preserving quoted commas."""
    quoted = f"""regexp_extract_all({line} || ',', '((?:"[^"]*+"|[^,])*+),')"""
    unquoted = f"""transform({quoted}, cell -> btrim(cell, '" '))"""
    return f"""if(contains({line}, '"'), {unquoted}, {text.split_cells(line)})"""


def _load_history_files(spark: SparkSession, folder: str, recursive: bool) -> DataFrame:
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)

    def build_column_indices_expr(name: str) -> str:
        is_match = f"trim(label) RLIKE '^({COLUMNS[name][1]})$'"
        indices = f"transform({_split_csv_line('lower(header)')}, (label, n) -> if({is_match}, n, NULL))"
        return f"array_compact({indices}) AS {name}_places"

    listing = list_files(spark, folder, recursive).filter(
        f"endswith(file_path, '{HISTORY_SUFFIX}')"
    )
    body_without_bom = r"replace(body, '\uFEFF', '')"
    return (
        load_bodies(listing, folder)
        .selectExpr("*", f"{text.lines(body_without_bom)} AS lines")
        .selectExpr("*", "get(lines, 0) AS header")
        .selectExpr(
            "*",
            *map(build_column_indices_expr, COLUMNS),
            "substring_index(file_path, '/', -1) AS file_name",
        )
        .selectExpr("*", f"{_PROBLEM_EXPR} AS problem")
    )
