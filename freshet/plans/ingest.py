"""Jobs that ingest the provider's responses from the landing zone.

Each job writes unparseable input to a ``_quarantine`` table in its folder and continues. All jobs
are idempotent: rerunning them on the same responses creates no duplicate rows.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshet import schemas
from freshet.functions import names
from freshet.functions.dates import in_dates, month_start
from freshet.operators import landing
from freshet.operators.series import collect_distinct_periods
from freshet.plans.boundaries import Boundaries
from freshet.plans.delivery import Delivery, deliver
from freshet.plans.inputs import Inputs
from freshet.session import materialize
from freshet.sources.files import QUARANTINE_FOLDER
from freshet.sources.landing import list_landing_folder, load_responses, get_raw_table
from freshet.sources.store import StoredTable

_QUARANTINE = "file_id BIGINT, reach_id BIGINT, issue_date DATE, product STRING, status STRING, text STRING"
_TAKEN = "file_id BIGINT, issue_month DATE"
_PARSERS = {"ensembles": landing.ensemble_rows, "stats": landing.stat_rows}


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return a folder's quarantine table of unparseable files and lines."""
    return StoredTable(
        spark, f"{folder}/{QUARANTINE_FOLDER}", _QUARANTINE, "issue_date"
    )


def _validate_and_quarantine(
    responses: DataFrame, folder: str
) -> tuple[DataFrame, list[dt.date]]:
    """Validate responses in one read, quarantine bad records, and return results and issue dates."""
    validated = materialize(landing.validate_files(responses))
    valid_name_counts = dict(
        validated.groupBy("issue_date").agg({"reach_id": "count"}).collect()
    )
    quarantine = get_quarantine_table(responses.sparkSession, folder)
    quarantine.append_unseen(
        landing.get_quarantine_records(validated), ["file_id"], list(valid_name_counts)
    )
    return validated, sorted(
        day for day, n_files in valid_name_counts.items() if n_files
    )


def validate(responses: DataFrame, folder: str) -> DataFrame:
    """Quarantine unparseable input and return a validation report covering every response."""
    validated, _ = _validate_and_quarantine(responses, folder)
    return landing.build_validation_report(validated)


def ingest(responses: DataFrame, folder: str, product: str) -> DataFrame:
    """Append one product's new files to its raw table in ``folder``, and return that table."""
    validated, dates = _validate_and_quarantine(
        responses.filter(responses["product"] == product), folder
    )
    table = get_raw_table(responses.sparkSession, folder, product)
    ingested_ids = table.read(dates).select("file_id").distinct()
    table.append(
        _PARSERS[product](validated.join(ingested_ids, "file_id", "left_anti"))
    )
    return table.read()


def ingest_folder(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    product: str,
    issue_dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Run ``ingest`` on a landing folder, opening only files that no completed run has processed."""
    ingest_log = StoredTable(spark, f"{folder}/{product}/_taken", _TAKEN, "issue_month")
    months = [day.replace(day=1) for day in issue_dates] if issue_dates else None
    listing = list_landing_folder(spark, landing_dir, [product], issue_dates)
    new_files = listing.join(ingest_log.read(months), "file_id", "left_anti")
    new_files = materialize(
        new_files.repartition(spark.sparkContext.defaultParallelism)
    )
    raw_df = ingest(load_responses(new_files, landing_dir), folder, product)
    ingest_log.append(
        new_files.selectExpr("file_id", f"{month_start('issue_date')} AS issue_month")
    )
    return raw_df


def upsert_ensembles(
    updates: DataFrame, folder: str, dates: list[dt.date] | None = None
) -> DataFrame:
    """Upsert timesteps into the current ensembles table, and return it with each row's ``outcome``.

    Only the partitions for the updated issue ``dates`` are read and rewritten.
    """
    schema = f"{schemas.ENSEMBLES}, outcome STRING"
    table = StoredTable(
        updates.sparkSession, f"{folder}/current_ensembles", schema, "issue_date"
    )
    if dates is None:
        dates = collect_distinct_periods(updates, "issue_date")
    table.replace(landing.merge_steps(table.read(dates), updates), dates)
    return table.read().selectExpr(
        "* EXCEPT (outcome)",
        f"if({in_dates('issue_date', dates)}, outcome, 'untouched') AS outcome",
    )


def merge_landed(responses: DataFrame, folder: str) -> DataFrame:
    """Upsert the landed ensemble files into the current ensembles table."""
    validated, dates = _validate_and_quarantine(
        responses.filter("product = 'ensembles'"), folder
    )
    return upsert_ensembles(landing.ensemble_rows(validated), folder, dates)


def deliver_landed(
    inputs: Inputs,
    responses: DataFrame,
    output_dir: str,
    tag: str = names.DEFAULT_FILE_TAG,
) -> Delivery:
    """Write boundary files directly from landed responses, without storing the raw tables."""
    validated, dates = _validate_and_quarantine(responses, output_dir)
    raw_tables = {
        product: landing.to_raw_table(parse(validated))
        for product, parse in _PARSERS.items()
    }
    boundaries = Boundaries(inputs.replacing(**raw_tables), dates)
    return deliver(boundaries, output_dir, monthly=False, tag=tag)
