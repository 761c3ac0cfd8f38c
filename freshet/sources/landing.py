"""Readers for the landing folder, where a downloader stores the provider's raw responses.

Response bodies contain no metadata, so the request and download time are encoded in the path::

    {product}/{issue date}/{reach id}_{UTC download time}_{file id}.csv
    ensembles/2024-03-15/7100048522_2024-03-15T090118.25_4711.csv
"""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freshet import schemas
from freshet.sources.files import list_files, load_bodies
from freshet.sources.locations import Location
from freshet.sources.store import StoredTable

PRODUCTS = ("ensembles", "stats")

# SQL expression that builds a response's path from the columns of ``read_landing_folder``.
RESPONSE_PATH = (
    "concat(product, '/', issue_date, '/', reach_id, '_', "
    "translate(string(loaded_at), ' :', 'T'), '_', file_id, '.csv')"
)

_PATH_PATTERN = r"r'^([\d-]+)/(-?\d+)_([\d-]+T\d\d)(\d\d)([\d.]+)_(-?\d+)\.csv\z'"

_FILE_STEP_SCHEMA = "file_id BIGINT, ts TIMESTAMP_NTZ, reach_id BIGINT, issue_date DATE"
_VALUE_SCHEMAS = {
    "ensembles": "flows ARRAY<DOUBLE>",
    "stats": f"{schemas.double_columns_ddl(schemas.RAW_STATISTICS)}, complete BOOLEAN",
}


def get_raw_table(spark: SparkSession, folder: str, product: str) -> StoredTable:
    """Return a product's raw table of ingested timesteps, with one row per file and timestamp."""
    schema = f"{_FILE_STEP_SCHEMA}, {_VALUE_SCHEMAS[product]}, loaded_at TIMESTAMP_NTZ"
    return StoredTable(spark, f"{folder}/{product}", schema, "issue_date")


def list_landing_folder(
    spark: SparkSession,
    folder: str,
    products: Sequence[str] = PRODUCTS,
    issue_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """List landing files with their path metadata, scanning only ``issue_dates`` if given.

    Files that do not end in ``.csv``, such as partial downloads, are skipped. A CSV file with a
    malformed path gets a null ``reach_id``, a hash of its path as ``file_id``, and its folder's
    date (falling back to 1970-01-01), so it can be quarantined like any other invalid file.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)
    subfolders = (
        [f"{issue_date}/" for issue_date in issue_dates] if issue_dates else [""]
    )
    listing_dfs = (
        _list_product_files(spark, folder, product, sub)
        for product in products
        for sub in subfolders
    )
    return reduce(DataFrame.unionByName, listing_dfs)


def load_responses(listing_df: DataFrame, folder: str) -> DataFrame:
    """Load the body of each listed response. If its path is malformed, use the path as the body."""
    body_expr = "if(reach_id IS NULL, file_path, body) AS body"
    responses_df = load_bodies(listing_df, folder)
    return responses_df.selectExpr(
        "file_id", "reach_id", "issue_date", "product", body_expr, "loaded_at"
    )


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    products: Sequence[str] = PRODUCTS,
    issue_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Read the responses found by ``list_landing_folder``, one row per response."""
    return load_responses(
        list_landing_folder(spark, folder, products, issue_dates), folder
    )


def _list_product_files(
    spark: SparkSession, folder: str, product: str, subfolder: str
) -> DataFrame:
    issue_date, reach_id, *timestamp_parts, file_id = (
        f"regexp_extract(path, {_PATH_PATTERN}, {group})" for group in range(1, 7)
    )
    is_valid_path = " AND ".join(
        f"{column} IS NOT NULL"
        for column in ("file_id", "reach_id", "issue_date", "loaded_at")
    )
    return (
        list_files(spark, f"{folder}/{product}/{subfolder}")
        .filter("file_path ILIKE '%.csv'")
        .selectExpr(f"'{subfolder}' || file_path AS path")
        .selectExpr(
            "path",
            f"try_cast({file_id} AS BIGINT) AS file_id",
            f"try_cast({reach_id} AS BIGINT) AS reach_id",
            f"try_cast({issue_date} AS DATE) AS issue_date",
            f"try_cast(concat_ws(':', {', '.join(timestamp_parts)}) AS TIMESTAMP_NTZ) AS loaded_at",
            f"'{product}/' || path AS file_path",
        )
        .selectExpr(
            f"if({is_valid_path}, file_id, xxhash64(file_path)) AS file_id",
            f"if({is_valid_path}, reach_id, NULL) AS reach_id",
            "nvl(try_cast(substring_index(path, '/', 1) AS DATE), DATE '1970-01-01') AS issue_date",
            f"'{product}' AS product",
            "loaded_at",
            "file_path",
        )
    )
