"""Write and read a corpus as files of token ids.

The output folder has one file per shard (see ``plane_format``) and a Parquet ``manifest`` with each
file's global token offset. The manifest is written last and readers load only the files it lists,
so an interrupted job exposes no partial corpus. Task retries are idempotent.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from freshet.llm.batches import Batches, find_run_bounds, lengths_to_offsets, to_binary
from freshet.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from freshet.llm.shards import iter_shards, build_ordered_shards, add_running_total
from freshet.llm.tokenizing import append_end_id, broadcast_tokenizer
from freshet.session import materialize
from freshet.sources.files import resolve_filesystem, whole_file
from freshet.sources.locations import Location

_MANIFEST = "manifest"
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    plane_bits: int = 8,
    chunk_ids: int = 1 << 16,
    shard_bytes: int = 1 << 25,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    Each file covers roughly ``shard_bytes`` of text. Returns the manifest: ``file_name``,
    ``n_tokens`` and ``start``, the file's global token offset. Raises ``FileExistsError`` if
    ``folder`` already contains a corpus.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates.
    Null ids sort first, and ties are broken by ``text``.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError("plane_bits must be 1 or 8, and chunk_ids positive")
    spark = docs.sparkSession
    location = Location(spark, folder)
    if location.exists(_MANIFEST):
        raise FileExistsError(f"{location.uri} already holds a corpus")
    location.create()
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write_shards, location.uri, tokenizer, end_id, plane_bits, chunk_ids
    )
    files = build_ordered_shards(docs, shard_bytes).mapInArrow(
        write_partition, "file_name STRING, n_tokens BIGINT"
    )
    manifest, _ = add_running_total(materialize(files), "file_name", "n_tokens")
    manifest.withColumnRenamed("before", "start").write.parquet(
        f"{location.uri}/{_MANIFEST}"
    )
    return spark.read.parquet(f"{location.uri}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian 32-bit integers.
    """
    uri = Location(spark, folder).uri
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet(f"{uri}/{_MANIFEST}").repartition(n_partitions)
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return manifest.mapInArrow(partial(_read_files, uri), schema)


def _write_shards(
    uri: str,
    shared: Broadcast,
    end_id: int,
    plane_bits: int,
    chunk_ids: int,
    batches: Batches,
) -> Batches:
    filesystem, base_path = resolve_filesystem(uri)
    tokenizer = shared.value
    id_bits = max(tokenizer.highest_id, end_id).bit_length()
    layout = PlaneLayout(chunk_ids, plane_bits, n_planes=-(-id_bits // plane_bits))
    for shard_id, shard_batches in iter_shards(batches):
        file_name = f"{shard_id:07d}.planes"
        with whole_file(filesystem, f"{base_path}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in shard_batches:
                pretokens = tokenizer.split(batch["text"])
                ids, offsets = tokenizer.ids(pretokens)
                ids, bounds = append_end_id(ids, offsets[pretokens.offsets], end_id)
                writer.append(batch["doc_id"], np.diff(bounds), ids)
            writer.finish()
        yield pa.record_batch({"file_name": [file_name], "n_tokens": [writer.n_ids]})


def _read_files(uri: str, batches: Batches) -> Batches:
    filesystem, base_path = resolve_filesystem(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            with filesystem.open_input_file(
                f"{base_path}/{entry['file_name']}"
            ) as file:
                yield from _documents(PlaneReader(file), entry["start"])


def _documents(reader: PlaneReader, file_start: int) -> Batches:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for start, end in find_run_bounds(offsets[:-1] // _IDS_PER_BATCH):
        documents = reader.documents[start:end]
        bounds = offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                ),
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary(
                    reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
                ),
            }
        )
