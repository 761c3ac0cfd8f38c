"""Compute exact token counts map-side, using a two-level cache.

The first level is a broadcast hash table of the lengths of the corpus's frequent pre-tokens. Misses
fall back to a worker-local cache and then to the tokenizer library. Texts and pre-tokens are never
shuffled: to build the table, each task emits a single summary of bounded size.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from freshet.llm.batches import (
    Batches,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from freshet.llm.hash_table import MISSING, HashTable
from freshet.llm.sharing import share
from freshet.llm.tokenizing import broadcast_tokenizer

# At this size the table takes 1.5 MB and fits in a core's CPU cache.
TABLE_ENTRIES = 1 << 16

_SUMMARY = np.dtype([("hash", "<u8"), ("count", "<f4"), ("length", "<i4")])
_SUMMARIES_PER_MERGE = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, length_cache: HashTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer library.

    Null and empty texts have no tokens. Duplicate rows and null ids are counted like any other row.
    ``length_cache`` is the output of ``build_pretoken_length_cache`` for the same tokenizer on any
    corpus. Passing it saves a scan and does not affect the counts.
    """
    spark = docs.sparkSession
    broadcast_cache = share(
        spark, length_cache or build_pretoken_length_cache(docs, tokenizer_path)
    )
    count_partition = partial(
        _count_batch_tokens, broadcast_tokenizer(spark, tokenizer_path), broadcast_cache
    )
    return select_id_and_text(docs).mapInArrow(
        count_partition, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


def build_pretoken_length_cache(
    docs: DataFrame, tokenizer_path: str, n_entries: int = TABLE_ENTRIES
) -> HashTable:
    """Build a lookup table of the lengths, in tokens, of up to ``n_entries`` frequent pre-tokens.

    Each task summarises its partition, and the summaries are merged by tree reduction.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = select_id_and_text(docs).select("text")
    n_summaries = texts.rdd.getNumPartitions()
    summaries = texts.mapInArrow(
        partial(_summarise_pretokens, tokenizer, n_entries), "summary BINARY"
    )
    while n_summaries > 1:
        n_summaries = -(-n_summaries // _SUMMARIES_PER_MERGE)
        repartitioned = summaries.repartition(n_summaries)
        summaries = repartitioned.mapInArrow(
            partial(_merge, n_entries), "summary BINARY"
        )
    summary = _merged((row.summary for row in summaries.collect()), n_entries)
    return HashTable.of(summary["hash"], summary["length"])


def _count_batch_tokens(
    shared: Broadcast, frequent: Broadcast, batches: Batches
) -> Batches:
    tokenizer = shared.value
    for batch in slice_batches(batches):
        pretokens = tokenizer.split(batch["text"])
        lengths = frequent.value.get(pretokens.hashes)
        cache_misses = np.flatnonzero(lengths == MISSING)
        lengths[cache_misses] = tokenizer.lengths(pretokens, cache_misses)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_tokens": np.diff(lengths_to_offsets(lengths)[pretokens.offsets]),
            }
        )


def _summarise_pretokens(
    shared: Broadcast, n_entries: int, batches: Batches
) -> Batches:
    tokenizer = shared.value

    def summarise_batch(batch: pa.RecordBatch) -> bytes:
        pretokens = tokenizer.split(batch["text"])
        hashes, first_idx, counts = np.unique(
            pretokens.hashes, return_index=True, return_counts=True
        )
        is_repeated = counts > 1
        columns = (
            hashes[is_repeated],
            counts[is_repeated],
            tokenizer.lengths(pretokens, first_idx[is_repeated]),
        )
        return np.rec.fromarrays(columns, _SUMMARY).tobytes()

    summary = _merged(map(summarise_batch, slice_batches(batches)), n_entries)
    yield pa.record_batch({"summary": [summary.tobytes()]})


def _merge(n_entries: int, batches: Batches) -> Batches:
    summary = _merged(
        (value.as_py() for batch in batches for value in batch["summary"]), n_entries
    )
    yield pa.record_batch({"summary": [summary.tobytes()]})


def _merged(summaries: Iterable[bytes], n_entries: int) -> np.ndarray:
    """Merge summaries incrementally, keeping the top ``n_entries`` by count after each step."""
    top_k = np.zeros(0, _SUMMARY)
    for summary in summaries:
        combined = np.concatenate([top_k, np.frombuffer(summary, _SUMMARY)])
        _, first_idx, inverse = np.unique(
            combined["hash"], return_index=True, return_inverse=True
        )
        top_k = combined[first_idx]
        top_k["count"] = np.bincount(inverse, combined["count"])
        top_k = top_k[np.argsort(-top_k["count"])[:n_entries]]
    return top_k
