"""Read and write small, individually named text files as DataFrames of ``file_path`` and ``body``.

Spark's writers generate their own file names, so tasks write these files directly through Arrow's
file systems. Paths are relative to a root folder.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from freshet.session import arrow_batches_of, create_empty_df, materialize
from freshet.sources.locations import Location

Batches = Iterator[pa.RecordBatch]

# Top-level folders in an output folder that are reserved for internal use by jobs.
REJECTS_FOLDER = "_rejects"
REPORTS_FOLDER = "_reports"
QUARANTINE_FOLDER = "_quarantine"
WITHDRAWN_FOLDER = "_withdrawn"

_RESERVED_FOLDERS = (
    REJECTS_FOLDER,
    REPORTS_FOLDER,
    QUARANTINE_FOLDER,
    WITHDRAWN_FOLDER,
)
_LISTING_SCHEMA = "file_path STRING, file_time TIMESTAMP, is_file BOOLEAN"
_FILES_PER_BATCH = 256
_FILES_PER_TASK = 5000
# A worker holds several batches of file contents in memory, and Spark's default allows 64 MB each.
_BYTES_PER_BATCH = 2 << 20


def write_files(files: DataFrame, root: str, carry_on: bool = False) -> DataFrame:
    """Write each ``body`` as UTF-8 to its ``file_path`` and return the rows without ``body``.

    Each file is written under a temporary name and then renamed, overwriting any existing file, so
    readers never see a partial file and task retries are idempotent. With ``carry_on``, a write
    that fails twice is recorded in ``write_error`` and the remaining files are still written.
    """
    Location(files.sparkSession, root).create()
    write = partial(_write, carry_on)
    written = _map_files(files, root, write, "write_error", StringType(), "body")
    with arrow_batches_of(files.sparkSession, _BYTES_PER_BATCH):
        return materialize(written if carry_on else written.drop("write_error"))


def load_bodies(listing: DataFrame, root: str) -> DataFrame:
    """Read each ``file_path`` into a ``body`` column, without listing any folders."""
    return _map_files(listing, root, _read, "body", StringType())


def summarize_files(
    listing: DataFrame, root: str, summarize: Callable, schema: str
) -> DataFrame:
    """Add a ``summary`` of each listed file, keeping its contents on the worker that reads it.

    ``summarize`` takes a batch of file contents and returns one tuple matching ``schema`` per file.
    """
    summary_type = StructType.fromDDL(schema)
    return _map_files(listing, root, _read, "summary", summary_type, finish=summarize)


def filter_existing_files(listing: DataFrame, root: str) -> DataFrame:
    """Return the rows whose ``file_path`` is an existing file at call time."""
    checked = _map_files(listing, root, _is_file, "is_file", BooleanType())
    return materialize(checked.where("is_file").drop("is_file"))


def withdraw_files(listing: DataFrame, root: str) -> None:
    """Soft-delete the listed files by moving them to a new folder under ``_withdrawn``."""
    move = partial(_move_to_folder, f"{WITHDRAWN_FOLDER}/{uuid.uuid4().hex}")
    materialize(_map_files(listing, root, move, "kept_as", StringType()))


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List the ``file_path`` and ``file_time`` of files under ``root``, regardless of name or size.

    One task lists the top level, then its subfolders are listed in parallel, once each. The result
    is evenly repartitioned. Only reserved folders and Hadoop's hidden checksum files are excluded.
    Returns an empty DataFrame if ``root`` does not exist.
    """
    location = Location(spark, root)
    if not location.exists():
        return create_empty_df(spark, _LISTING_SCHEMA).drop("is_file")
    n_cores = spark.sparkContext.defaultParallelism
    root_df = spark.sql("SELECT '' AS file_path")
    entries = materialize(
        root_df.mapInArrow(partial(_list_entries, location.uri, False), _LISTING_SCHEMA)
    )
    if recursive:
        folders = entries.where(f"NOT is_file AND file_path NOT IN {_RESERVED_FOLDERS}")
        folders = folders.repartition(n_cores)
        nested_entries = folders.mapInArrow(
            partial(_list_entries, location.uri, True), _LISTING_SCHEMA
        )
        entries = entries.union(materialize(nested_entries))
    files = entries.where(
        r"is_file AND file_path NOT RLIKE r'(^|/)\.[^/]*\.crc\z'"
    ).drop("is_file")
    return files.repartition(max(n_cores, files.count() // _FILES_PER_TASK))


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``file_path`` and ``body`` of every file found by ``list_files``."""
    return load_bodies(list_files(spark, root).drop("file_time"), root)


def resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def whole_file(filesystem: arrow_fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file that is renamed to ``path`` on success and deleted on failure."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def _map_files(
    df: DataFrame,
    root: str,
    func: Callable,
    output_col: str,
    output_type: DataType,
    *arg_cols: str,
    finish: Callable = list,
) -> DataFrame:
    """Apply ``func`` to each ``file_path`` and add the results as ``output_col``.

    The ``arg_cols`` are passed to ``func`` as extra arguments and dropped from the output.
    ``finish`` converts each batch of results into the values of the new column.
    """
    uri = Location(df.sparkSession, root).uri
    arrow_type = to_arrow_type(output_type)

    def process_batches(batches: Batches) -> Batches:
        process_file = partial(func, *resolve_filesystem(uri))
        for batch in batches:
            arguments = (
                (v.as_py() for v in batch[column])
                for column in ("file_path", *arg_cols)
            )
            remaining = batch.drop_columns(arg_cols)
            for results in _batch_results(map(process_file, *arguments)):
                chunk = remaining[: len(results)]
                remaining = remaining[len(results) :]
                yield chunk.append_column(
                    output_col, pa.array(finish(results), arrow_type)
                )

    schema = StructType(
        [*df.drop(*arg_cols).schema, StructField(output_col, output_type)]
    )
    return df.mapInArrow(process_batches, schema)


def _batch_results(results: Iterator) -> Iterator[list]:
    """Group results into batches, flushing when the file count or byte limit is reached."""
    batch, n_bytes = [], 0
    for result in results:
        batch.append(result)
        n_bytes += sys.getsizeof(result)
        if len(batch) == _FILES_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _write(
    carry_on: bool,
    filesystem: arrow_fs.FileSystem,
    base: str,
    file_path: str,
    body: str | None,
) -> str | None:
    if ".." in file_path.split("/"):
        raise ValueError(f"{file_path!r} leads out of the output folder")
    target = f"{base}/{file_path}"

    def write_once() -> None:
        with whole_file(filesystem, target) as stream:
            stream.write((body or "").encode())

    try:
        try:
            write_once()
        except OSError:
            filesystem.create_dir(posixpath.dirname(target))
            write_once()
    except OSError as error:
        if not carry_on:
            raise
        return str(error)
    return None


def _read(filesystem: arrow_fs.FileSystem, base: str, file_path: str) -> str:
    with filesystem.open_input_stream(
        f"{base}/{file_path}", compression=None
    ) as stream:
        return stream.read().decode(errors="replace")


def _is_file(filesystem: arrow_fs.FileSystem, base: str, file_path: str) -> bool:
    return filesystem.get_file_info(f"{base}/{file_path}").is_file


def _move_to_folder(
    folder: str, filesystem: arrow_fs.FileSystem, base: str, file_path: str
) -> str:
    # A previous task attempt may have already moved the file.
    if _is_file(filesystem, base, file_path):
        filesystem.create_dir(posixpath.dirname(f"{base}/{folder}/{file_path}"))
        filesystem.move(f"{base}/{file_path}", f"{base}/{folder}/{file_path}")
    return f"{folder}/{file_path}"


def _list_entries(uri: str, recursive: bool, folders: Batches) -> Batches:
    filesystem, base = resolve_filesystem(uri)
    for batch in folders:
        for folder in batch["file_path"].to_pylist():
            selector = arrow_fs.FileSelector(
                f"{base}/{folder}".rstrip("/"), recursive=recursive
            )
            if entries := filesystem.get_file_info(selector):
                yield pa.record_batch(
                    {
                        "file_path": [entry.path[len(base) + 1 :] for entry in entries],
                        "file_time": pa.array(
                            [e.mtime for e in entries], pa.timestamp("us", "UTC")
                        ),
                        "is_file": [entry.is_file for entry in entries],
                    }
                )
