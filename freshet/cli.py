"""Command-line interface with one subcommand per job."""

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from freshet.functions.dates import parse_issue_date
from freshet.functions.names import DEFAULT_FILE_TAG
from freshet.operators import archive
from freshet.plans import backfill, curves, delivery, ingest, monthly
from freshet.plans.inputs import Inputs
from freshet.session import materialize, create_session_builder
from freshet.sources.files import scan_files
from freshet.sources.history import read_history_folder, find_invalid_history_files
from freshet.sources.landing import PRODUCTS, read_landing_folder
from freshet.sources.stations import CSV_DIALECT
from freshet.sources.store import DEFAULT_BUCKETS
from freshet.streaming.archive import ArchiveUpdate
from freshet.streaming.job import read_ensemble_stream, read_stats_stream

Options = argparse.Namespace

_MAX_SUMMARY_LINES = 20


def _print_summary(df: DataFrame, status: str, reason_col: str, id_col: str) -> None:
    """Print row counts by reason, followed by the first few distinct (id, reason) pairs."""
    for reason, count in sorted(df.groupBy(reason_col).count().collect()):
        print(f"{status} with {reason}: {count}")
    for row in (
        df.select(id_col, reason_col)
        .distinct()
        .orderBy(id_col, reason_col)
        .take(_MAX_SUMMARY_LINES)
    ):
        print(f"  {row[id_col]!r}: {row[reason_col]}")


def _report_write_result(result: delivery.Delivery) -> None:
    print(f"files written to {result.folder}: {result.files.count()}")
    _print_summary(result.rejects, "rejected", "reason", "station_id")
    print(f"all rejected stations: {result.export_rejects()}")
    if not result.rejects.filter("reason = 'write_failed'").isEmpty():
        raise SystemExit("some files could not be written")


def _inputs(options: Options) -> Inputs:
    """Build the job inputs from the tables directory, applying any command-line overrides."""
    spark = create_session_builder().getOrCreate()
    inputs = Inputs(spark, options.tables).serving(
        options.stations, options.registry, options.catalogue, options.encoding
    )
    if options.history_dir:
        invalid_files = find_invalid_history_files(spark, options.history_dir)
        _print_summary(materialize(invalid_files), "unread", "problem", "file_path")
        inputs = inputs.replacing(
            observed=read_history_folder(spark, options.history_dir)
        )
    return inputs


def _load_curves(inputs: Inputs, options: Options) -> DataFrame | None:
    if options.curves is None:
        return None
    if not curves.get_curve_table(inputs.spark, options.curves).progress:
        raise SystemExit(f"{options.curves} holds no stored curves")
    return curves.read_curves(inputs.spark, options.curves)


def _daily(inputs: Inputs, options: Options) -> None:
    """write one issue date's boundary files"""
    _report_write_result(
        delivery.run_daily(
            inputs,
            options.output,
            issue_date=options.issue_date,
            bias_corrected=options.bias_corrected,
            cache_dir=options.cache_dir,
            average=options.average,
            tag=options.tag,
            curves=_load_curves(inputs, options),
        )
    )


def _run_publish(inputs: Inputs, options: Options) -> None:
    """file today's boundary files, or those of other dates, under monthly folders"""
    dates = (
        None if options.all_dates else options.issue_dates or [parse_issue_date(None)]
    )
    bias_curves = _load_curves(inputs, options)
    format_options = {"tag": options.tag, "average": options.average}
    _report_write_result(
        delivery.publish_archive(
            inputs, options.output, dates, bias_curves, **format_options
        )
    )


def _run_backfill(inputs: Inputs, options: Options) -> None:
    """build or resume the stored boundary table"""
    bias_corrected = delivery.parse_bool(options.bias_corrected)
    store = backfill.backfill(
        inputs, options.output, options.issue_dates, bias_corrected, options.average
    )
    _print_summary(
        store.rejects.read(options.issue_dates), "rejected", "reason", "station_id"
    )


def _run_follow(inputs: Inputs, options: Options) -> None:
    """keep the stored boundary table current as downloads arrive"""
    ArchiveUpdate(
        inputs, options.output, _load_curves(inputs, options), options.buckets
    ).start(
        read_ensemble_stream(inputs.spark, f"{options.inbox}/ensembles"),
        read_stats_stream(inputs.spark, f"{options.inbox}/stats"),
        every=options.every,
    ).awaitTermination()


def _run_ingest(inputs: Inputs, options: Options) -> None:
    """add the landed responses to the raw tables"""
    for product in PRODUCTS:
        ingest.ingest_folder(
            inputs.spark, options.landing, options.output, product, options.issue_dates
        )


def _run_deliver_landed(inputs: Inputs, options: Options) -> None:
    """write boundary files straight from the landed responses"""
    responses = read_landing_folder(
        inputs.spark, options.landing, PRODUCTS, options.issue_dates
    )
    _report_write_result(
        ingest.deliver_landed(inputs, responses, options.output, options.tag)
    )


def _run_monthly(inputs: Inputs, options: Options) -> None:
    """update the stored gauge history, simulation and bias curves"""
    print(
        f"curves stored: {monthly.run_monthly(inputs, options.output, options.buckets).count()}"
    )


def _run_export(inputs: Inputs, options: Options) -> None:
    """copy a stored boundary table to plain Parquet, and its rejects to CSV"""
    store = backfill.BoundaryStore(inputs.spark, options.store)
    boundary = store.boundary.read(options.issue_dates)
    boundary.write.partitionBy("issue_date").parquet(f"{options.output}/boundary")
    rejects = store.rejects.read(options.issue_dates)
    rejects.write.options(**CSV_DIALECT).csv(f"{options.output}/rejects")


def _run_audit(inputs: Inputs, options: Options) -> None:
    """check an archive folder, and write verdicts, gaps and differing copies as CSV"""
    files = scan_files(inputs.spark, options.archive)
    reports = {
        "verdicts": materialize(archive.audit(files, options.tag)),
        "gaps": archive.gaps(files, options.tag),
        "shared_reaches": archive.shared_reach_check(
            files, inputs.stations, options.tag
        ),
    }
    for name, report in reports.items():
        report.write.options(**CSV_DIALECT).csv(f"{options.output}/{name}")
    _print_summary(
        reports["verdicts"].filter("verdict <> 'ok'"), "failed", "verdict", "file_path"
    )


def _run_query(inputs: Inputs, options: Options) -> None:
    """write the result of a ready-made query as Parquet"""
    module_name, _, query_name = options.name.partition(".")
    query = getattr(
        importlib.import_module(f"freshet.queries.{module_name}"), query_name
    )
    query(inputs.spark, options.tables).write.parquet(options.output)


_ARGUMENTS = {
    "tables": {"help": "the folder of input tables"},
    "output": {"help": "the folder to write to"},
    "landing": {"help": "the folder of landed provider responses"},
    "inbox": {"help": "the folder whose ensembles/ and stats/ receive Parquet files"},
    "store": {"help": "the folder that backfill or follow writes to"},
    "archive": {"help": "the folder above the monthly folders"},
    "name": {"help": "a query of freshet.queries, such as verification.ensemble_crps"},
    "--stations": {
        "nargs": "+",
        "help": "station ids; the requested stations by default",
    },
    "--registry": {"help": "a CSV of station_id,reach_id"},
    "--catalogue": {"help": "the station catalogue as CSV"},
    "--encoding": {"default": "UTF-8", "help": "the catalogue's encoding"},
    "--issue-date": {
        "type": parse_issue_date,
        "help": "yyyyMMdd; today in UTC by default",
    },
    "--issue-dates": {
        "nargs": "+",
        "type": parse_issue_date,
        "help": "only these, as yyyyMMdd",
    },
    "--all-dates": {
        "action": "store_true",
        "help": "every issue date instead of today",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "how finely new tables split",
    },
    "--bias-corrected": {
        "default": "false",
        "help": "true, yes, y or 1 turns correction on",
    },
    "--history-dir": {"help": "a folder of gauge history files"},
    "--cache-dir": {"help": "a simulation cache"},
    "--curves": {"help": "stored bias curves to correct with"},
    "--average": {
        "choices": ["sum", "mean"],
        "default": "sum",
        "help": "what flow_avg holds",
    },
    "--tag": {
        "default": DEFAULT_FILE_TAG,
        "help": "the word before the date in file names",
    },
    "--every": {
        "help": "an interval such as '5 minutes'; by default stop once caught up"
    },
}

_NETWORK_FLAGS = "--stations --registry --catalogue --encoding"

_COMMANDS: dict[str, tuple[Callable[[Inputs, Options], None], str]] = {
    "daily": (
        _daily,
        f"tables output {_NETWORK_FLAGS} --issue-date --curves --bias-corrected --history-dir "
        "--cache-dir --average --tag",
    ),
    "publish": (
        _run_publish,
        f"tables output {_NETWORK_FLAGS} --issue-dates --all-dates --curves --average --tag",
    ),
    "backfill": (
        _run_backfill,
        f"tables output {_NETWORK_FLAGS} --issue-dates --bias-corrected --history-dir --average",
    ),
    "follow": (
        _run_follow,
        f"tables inbox output {_NETWORK_FLAGS} --curves --every --buckets",
    ),
    "ingest": (_run_ingest, "landing output --issue-dates"),
    "deliver-landed": (
        _run_deliver_landed,
        f"tables landing output {_NETWORK_FLAGS} --issue-dates --tag",
    ),
    "monthly": (
        _run_monthly,
        f"tables output {_NETWORK_FLAGS} --history-dir --buckets",
    ),
    "export": (_run_export, "store output --issue-dates"),
    "audit": (_run_audit, "archive output --registry --tag"),
    "query": (_run_query, "name tables output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="freshet", description="River-flow boundary jobs."
    )
    input_options = (
        "tables",
        "stations",
        "registry",
        "catalogue",
        "encoding",
        "history_dir",
    )
    parser.set_defaults(**dict.fromkeys(input_options))
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)
    options.run(_inputs(options), options)
