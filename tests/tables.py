"""Helpers for building small input tables from inline test rows."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from freshet.plans.inputs import TABLES, Inputs

NAN = float("nan")
ISSUE_DATE = dt.date(2024, 10, 27)
DAY = dt.timedelta(days=1)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``name``."""
    fields = [field.split() for field in TABLES[name][1].split(", ")]
    return pa.table(
        {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[sql_type])
            for i, (column, sql_type) in enumerate(fields)
        }
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``rows`` using the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name][1])


def make_inputs(spark: SparkSession, **rows_by_table: list[tuple]) -> Inputs:
    """Build ``Inputs`` from rows keyed by table name."""
    return Inputs(
        spark,
        **{
            name: make_dataframe(spark, name, rows)
            for name, rows in rows_by_table.items()
        },
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet (empty if omitted) and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, (file_name, _) in TABLES.items():
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{file_name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def at(hours: float, day: dt.date = ISSUE_DATE) -> dt.datetime:
    """Return the timestamp ``hours`` after midnight on ``day``."""
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)


def make_ensemble_row(
    hours: float,
    flows: list | None,
    reach: int = 1,
    issue: dt.date = ISSUE_DATE,
    load: float = 9,
):
    """Build an ensemble forecast row."""
    return reach, issue, at(hours, issue), flows, at(load, issue)


def stat(
    hours: float, flow, reach: int = 1, issue: dt.date = ISSUE_DATE, load: float = 9
):
    """Build a statistics row from a tuple of six values or a scalar used for all six."""
    values = flow if isinstance(flow, tuple) else (flow,) * 6
    return reach, issue, at(hours, issue), *values, at(load, issue)


def make_history_rows(
    key: str | int, start_date: dt.date, values: list, load: float = 0
) -> list[tuple]:
    """Build history rows for consecutive days beginning on ``start_date``."""
    return [
        (key, start_date + i * DAY, value, at(load)) for i, value in enumerate(values)
    ]
