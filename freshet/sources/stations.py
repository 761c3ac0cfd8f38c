"""Readers for the station list, station-to-reach registry and agency station catalogue."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freshet import schemas

# The lake system stations that a run processes by default, mapped to their reach ids.
DEFAULT_REGISTRY = {
    "S191_S": 13082707,
    "S65E_S": 13082699,
    "S65EX1_S": 13082699,
    "S84_S": 13082700,
    "S154_C": 13082716,
    "S71_S": 13082743,
    "S72_S": 13082727,
    "FISHP": 13082756,
    "S308.DS": 13082736,
    "L8.441": 13082747,
    "S133_P": 13082709,
    "S127_C": 13082716,
    "S127_P": 13082716,
    "S129_C": 13082727,
    "S135_C": 13082725,
    "S2_P": 13082783,
    "S3_P": 13082809,
    "S4_P": 13082806,
    "S351_S": 13082804,
    "S352_S": 13082762,
    "S354_S": 13082809,
    "S129 PMP_P": 13082727,
    "S135 PMP_P": 13082725,
    "S77_S": 13082767,
    "INDUST": 13082806,
    "S79_S": 13082791,
    "S80_S": 13082718,
    "S40_S": 13082797,
    "S49_S": 13082696,
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def station_list(spark: SparkSession, station_ids: Iterable[str]) -> DataFrame:
    """Create a DataFrame of requested stations from the given ids."""
    return spark.createDataFrame(
        pa.table({"station_id": pa.array(station_ids, pa.string())})
    )


def read_registry(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the registry from a ``station_id,reach_id`` CSV, defaulting to ``DEFAULT_REGISTRY``."""
    if path is not None:
        return _read_csv(spark, path, schemas.REGISTRY)
    columns = {
        "station_id": list(DEFAULT_REGISTRY),
        "reach_id": list(DEFAULT_REGISTRY.values()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_catalogue(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the catalogue CSV, preserving quoted commas, line breaks and surrounding whitespace."""
    return _read_csv(spark, path, schemas.CATALOGUE, encoding=encoding, multiLine=True)


def _read_csv(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    # Validate the header against the schema so columns are never silently swapped. The nullValue
    # sentinel never occurs in text, so only unquoted empty fields are null; "" is an empty string.
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, enforceSchema=False, nullValue="\uffff")
        .csv(path, **options)
    )
