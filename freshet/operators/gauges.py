"""Data quality checks for gauge records: coverage, suspect readings and gaps."""

from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.functions.units import all_present
from freshet.operators.bias import MIN_SAMPLE
from freshet.operators.history import get_valid_readings
from freshet.operators.series import get_latest_rows, consecutive_run_id_expr

_FILE_DATE_WINDOW = "OVER (PARTITION BY file_name ORDER BY flow_date)"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_coverage(observed: DataFrame, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Summarize each file's date range, gaps and calendar months with enough data for a curve."""
    latest = get_latest_rows(observed, ["file_name", "flow_date"], "flow_cmd")
    month_ready_flags = (
        f"bigint(count_if(month(flow_date) = {m}) >= {min_sample})"
        for m in range(1, 13)
    )
    return (
        latest.withColumn(
            "flow_date", *exprs(f"if({all_present('flow_cmd')}, flow_date, NULL)")
        )
        .selectExpr(
            "*", f"datediff(flow_date, lag(flow_date) {_FILE_DATE_WINDOW}) - 1 AS gap"
        )
        .groupBy("file_name")
        .agg(
            *exprs(
                "count(flow_date) AS n_days",
                "count_if(flow_date IS NULL) AS n_missing",
                "min(flow_date) AS first_date",
                "max(flow_date) AS last_date",
                "count_if(gap > 0) AS n_gaps",
                "coalesce(max(gap), 0) AS longest_gap",
                f"{' + '.join(month_ready_flags)} AS months_ready",
            )
        )
    )


def estimate_coverage(observed: DataFrame) -> DataFrame:
    """Estimate distinct files and file-days per month, per year and overall, from the raw rows.

    One scan builds monthly HyperLogLog sketches, which are merged into yearly and overall counts.
    """
    monthly_sketches = (
        observed.filter(all_present("flow_cmd"))
        .groupBy(*exprs("year(flow_date) AS year", "month(flow_date) AS month"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"hll_sketch_agg(xxhash64(file_name), {_SKETCH_BITS}) AS files",
                f"hll_sketch_agg(xxhash64(file_name, flow_date), {_SKETCH_BITS}) AS file_days",
            )
        )
    )
    labels = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({labels}) AS period_label")
        .groupBy("period_label")
        .agg(
            *exprs(
                "sum(n_rows) AS n_rows",
                "hll_sketch_estimate(hll_union_agg(files)) AS n_files",
                "hll_sketch_estimate(hll_union_agg(file_days)) AS n_file_days",
            )
        )
    )


def find_suspect_values(
    observed: DataFrame, spike_factor: int = 10, stuck_days: int = 7
) -> DataFrame:
    """Find readings that suggest reverse flow, a one-day spike or a stuck sensor."""

    def adjacent_flow_expr(window_func: str) -> str:
        is_adjacent = f"abs(datediff(flow_date, {window_func}(flow_date) {_FILE_DATE_WINDOW})) = 1"
        return f"if({is_adjacent}, {window_func}(flow_cmd) {_FILE_DATE_WINDOW}, NULL)"

    return (
        get_valid_readings(observed)
        .selectExpr(
            "*",
            f"{adjacent_flow_expr('lag')} AS before",
            f"{adjacent_flow_expr('lead')} AS after",
        )
        .selectExpr(
            "*",
            f"{consecutive_run_id_expr('flow_date', 'file_name', 'flow_cmd')} AS run",
        )
        .selectExpr(
            "file_name",
            "flow_date",
            "flow_cmd",
            f"""CASE WHEN flow_cmd < 0 THEN 'negative'
                     WHEN before > 0 AND after > 0
                      AND flow_cmd > {spike_factor} * greatest(before, after) THEN 'spike'
                     WHEN flow_cmd > 0
                      AND count(*) OVER (PARTITION BY file_name, flow_cmd, run) >= {stuck_days}
                     THEN 'stuck' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def fill_gaps(observed: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Expand each file to a continuous daily series and linearly interpolate short gaps."""
    is_short_gap = f"span - 1 <= {max_gap_days}"
    return (
        get_valid_readings(observed)
        .selectExpr(
            "*",
            f"coalesce(datediff(lead(flow_date) {_FILE_DATE_WINDOW}, flow_date), 1) AS span",
            f"lead(flow_cmd) {_FILE_DATE_WINDOW} AS next_cmd",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .selectExpr(
            "file_name",
            "date_add(flow_date, step) AS flow_date",
            f"""CASE WHEN step = 0 THEN flow_cmd
                     WHEN {is_short_gap} THEN flow_cmd + (next_cmd - flow_cmd) * step / span
                     END AS flow_cmd""",
            f"""CASE WHEN step = 0 THEN 'observed'
                     WHEN {is_short_gap} THEN 'interpolated' ELSE 'gap' END AS source""",
        )
    )
