"""Validate and parse the provider's CSV responses.

Each response has its own header, and a malformed file or line must not fail the others. Each file
is processed as a single row, so validation and parsing need no shuffle.
"""

from pyspark.sql import DataFrame

from freshet.functions import arrays, exprs, names, text
from freshet.functions.members import nans_to_null
from freshet.operators.series import get_latest_rows
from freshet.schemas import RAW_STATISTICS, STATISTICS, STEP_KEY

_STAT_HEADERS = {
    name: label + names.PER_SECOND for name, label in names.STATISTIC_HEADERS.items()
}

# The member column names required in a header of this length, in member order.
_MEMBER_HEADERS = f"transform(sequence(1, size(header) - 1), n -> {names.member_header('n', names.PER_SECOND)})"

_STATUS = f"""
    CASE WHEN reach_id IS NULL THEN 'bad_name'
         WHEN header IS NULL THEN 'empty'
         WHEN header[0] <> '{names.TIME_HEADER}' OR size(header) < 2
           OR size(array_distinct(header)) < size(header) THEN 'bad_header'
         WHEN product = 'ensembles' AND size(array_except({_MEMBER_HEADERS}, header)) = 0
           OR product = 'stats' AND size(array_except(
                  {text.string_array([_STAT_HEADERS[name] for name in STATISTICS])}, header)) = 0
         THEN 'accepted' ELSE 'bad_header' END"""

# The line's timestamp, or null if the line is invalid.
_TIMESTAMP_IF_VALID = rf"""
    if({text.count_cells("line")} = size(header)
       AND line RLIKE r'^[^,]*+(?:,(?:{text.NUMBER_PATTERN}|(?i:nan))?+)*+\z',
       {text.parse_utc_timestamp("substring_index(line, ',', 1)")}, NULL)"""


def validate_files(responses: DataFrame) -> DataFrame:
    """Validate each response, adding ``status``, ``header``, data ``lines`` and their ``times``.

    An invalid line has a null timestamp. A rejected file has no lines and keeps its ``body``.
    """
    return (
        responses.selectExpr("*", f"{text.lines('body')} AS all_lines")
        .selectExpr("*", f"{text.split_cells('get(all_lines, 0)')} AS header")
        .selectExpr("*", f"{_STATUS} AS status")
        .selectExpr(
            "* EXCEPT (body, all_lines)",
            "if(status = 'accepted', NULL, body) AS body",
            "slice(all_lines, 2, if(status = 'accepted', size(all_lines), 0)) AS lines",
        )
        .selectExpr("*", f"transform(lines, line -> {_TIMESTAMP_IF_VALID}) AS times")
    )


def build_validation_report(checked: DataFrame) -> DataFrame:
    """Report each file's status and its counts of valid and invalid lines."""
    return checked.selectExpr(
        "file_id",
        "status",
        "bigint(size(array_compact(times))) AS good_lines",
        "size(times) - good_lines AS bad_lines",
    )


def get_quarantine_records(checked: DataFrame) -> DataFrame:
    """Return one record per rejected file or ``bad_line``, with its status and raw ``text``."""
    bad_lines = (
        "transform(filter(lines, (line, i) -> times[i] IS NULL), v -> ('bad_line', v))"
    )
    records = f"if(status = 'accepted', {bad_lines}, array(struct(status AS col1, body AS v)))"
    return checked.selectExpr(
        "file_id",
        "reach_id",
        "issue_date",
        "product",
        f"inline({records}) AS (status, text)",
    )


def _parse_valid_lines(
    checked: DataFrame, product: str, headers_expr: str
) -> DataFrame:
    """Parse each file's last valid line per timestamp, reading ``headers_expr`` into ``flows``."""
    return (
        checked.filter(f"product = '{product}' AND status = 'accepted'")
        .selectExpr("*", f"{text.indexes_of('header', headers_expr)} AS places")
        .selectExpr(
            "* EXCEPT (lines, times)",
            f"inline({arrays.last_per_key('times', 'lines')}) AS (ts, line)",
        )
        .selectExpr("*", f"{text.parse_numbers_at('line', 'places')} AS flows")
    )


def ensemble_rows(checked: DataFrame) -> DataFrame:
    """Parse accepted ensemble files into timesteps, with member n at position n of ``flows``."""
    return _parse_valid_lines(checked, "ensembles", _MEMBER_HEADERS).select(
        "file_id", "ts", "reach_id", "issue_date", "flows", "loaded_at"
    )


def stat_rows(checked: DataFrame) -> DataFrame:
    """Parse accepted statistics files into timesteps.

    ``complete`` checks every column except the high-resolution run, including unknown columns.
    """
    headers_expr = text.string_array([_STAT_HEADERS[name] for name in RAW_STATISTICS])
    present_or_optional = f"cell RLIKE '[0-9]' OR name = '{_STAT_HEADERS['high_res']}'"
    return _parse_valid_lines(checked, "stats", headers_expr).selectExpr(
        "file_id",
        "ts",
        "reach_id",
        "issue_date",
        *(f"flows[{index}] AS {name}" for index, name in enumerate(RAW_STATISTICS)),
        f"array_min(zip_with({text.split_cells('line')}, header, (cell, name) -> {present_or_optional})) AS complete",
        "loaded_at",
    )


def to_raw_table(steps: DataFrame) -> DataFrame:
    """Convert to the raw schema, nulling ``flow_avg`` in incomplete rows so cleaning drops them."""
    if "complete" not in steps.columns:
        return steps
    return steps.withColumn("flow_avg", *exprs("if(complete, flow_avg, NULL)")).drop(
        "complete"
    )


def merge_steps(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert timesteps, recording the ``outcome``. Only a strictly later load replaces a row."""
    source = get_latest_rows(updates, STEP_KEY, "flows", "loaded_at")
    source = source.withColumnsRenamed(
        {"flows": "new_flows", "loaded_at": "new_loaded_at"}
    )
    is_upserted = "outcome IN ('inserted', 'updated')"
    return (
        target.select(*STEP_KEY, "flows", "loaded_at")
        .join(source, STEP_KEY, "full")
        .selectExpr(
            "*",
            """CASE WHEN loaded_at IS NULL THEN 'inserted'
                    WHEN new_loaded_at IS NULL THEN 'untouched'
                    WHEN new_loaded_at > loaded_at THEN 'updated' ELSE 'stale' END AS outcome""",
        )
        .selectExpr(
            *STEP_KEY,
            f"if({is_upserted}, {nans_to_null('new_flows')}, flows) AS flows",
            f"if({is_upserted}, new_loaded_at, loaded_at) AS loaded_at",
            "outcome",
        )
    )
