"""Pack documents into fixed-length training sequences, in document id order.

Cutting at every full window needs no padding but splits sentences, while cutting only at document
boundaries needs a lot of padding. Dynamic programming minimizes padding plus cut penalties.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.llm.batches import Batches, concat_ranges, to_binary
from freshet.llm.shards import iter_shards, build_ordered_shards
from freshet.llm.tokenizing import (
    Pretokens,
    Tokenizer,
    append_end_id,
    broadcast_tokenizer,
)

PIECES = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)

# Shards with more tokens than this (e.g. from a heavily repeated id) are packed in multiple runs.
MAX_RUN_TOKENS = 1 << 23

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_CLOSES = np.isin(np.arange(256), list(b"\"')]"))


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting a document, in padding tokens. Cuts between documents have no penalty.

    A sentence is only cut if it is longer than ``long_sentence`` tokens or longer than the window.
    """

    between_sentences: int = 32
    within_sentence: int = 128
    long_sentence: int = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 1 << 23,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, with one row per document piece.

    A document is its token ids followed by ``end_id``, ``doc_tokens`` in total. Each piece holds
    ``length`` tokens from ``start`` as little-endian 32-bit ``ids``, placed at ``offset`` in its
    sequence. ``sequence_id`` increases with ``doc_id`` but is not consecutive. Each shard of
    ``shard_bytes`` of text is packed optimally and independently, and ties go to the later cut.

    A null or empty text produces only the end id. All rows are packed, including duplicates. Null
    ids sort first, and rows with the same id are ordered by text.
    """
    if window < 1:
        raise ValueError("window must hold at least one token")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    pack_shards = partial(_pack_shards, tokenizer, end_id, window, penalties)
    return build_ordered_shards(docs, shard_bytes).mapInArrow(pack_shards, PIECES)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Assemble ``pack_documents`` output into one row per sequence, padded with ``pad_id``.

    ``n_tokens`` counts the non-padding ``ids``. ``offsets`` and ``doc_ids`` give each piece's start
    and source document, for masking attention across documents. A sequence longer than ``window``
    raises an error. Empty input produces no rows.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *exprs(
            "sum(length) AS n_tokens",
            "sort_array(collect_list(struct(offset, doc_id))) AS places",
            "listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids",
        )
    )
    padded = f"rpad(ids, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    overflow_error = "raise_error('the pieces were packed for a longer window')"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "places.offset AS offsets",
        "places.doc_id AS doc_ids",
        f"if(n_tokens <= {window}, {padded}, {overflow_error}) AS ids",
    )


def choose_cuts(positions: list[int], penalties: list[int], window: int) -> list[int]:
    """Return the minimum-cost cuts from 0 to the last of the ascending ``positions``, inclusive.

    A sequence from i to j costs ``window - (j - i)`` plus the penalty at j. The best start for j
    therefore minimizes cost plus position within the window, which a monotonic queue tracks.
    """
    predecessors = {}
    queue = deque([(0, 0)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        key, predecessors[position] = queue[0]
        key += window + penalty
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


class _TokenBuffer(NamedTuple):
    """Concatenated token ids of consecutive documents, with document and sentence end offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    doc_ends: np.ndarray
    sentence_ends: np.ndarray


def _pack_shards(
    tokenizer: Broadcast,
    end_id: int,
    window: int,
    penalties: CutPenalties,
    batches: Batches,
) -> Batches:
    for shard, shard_batches in iter_shards(batches):
        next_sequence_id = shard << 32
        for run in _iter_token_buffers(tokenizer.value, end_id, shard_batches):
            cuts = np.array(
                choose_cuts(*_find_candidate_cuts(run, window, penalties), window)
            )
            yield _split_into_pieces(run, cuts, next_sequence_id)
            next_sequence_id += len(cuts) - 1


def _iter_token_buffers(
    tokenizer: Tokenizer, end_id: int, batches: Batches
) -> Iterator[_TokenBuffer]:
    def concat_buffers(buffers: list[_TokenBuffer]) -> _TokenBuffer:
        doc_ids, *arrays = zip(*buffers)
        return _TokenBuffer(pa.concat_arrays(doc_ids), *map(np.concatenate, arrays))

    buffers, n_tokens = [], 0
    for batch in batches:
        pretokens = tokenizer.split(batch["text"])
        ids, offsets = tokenizer.ids(pretokens)
        ids, bounds = append_end_id(ids, offsets[pretokens.offsets], end_id)
        sentence_starts = _find_sentence_starts(pretokens)
        end_ids_before = (
            np.searchsorted(pretokens.offsets, sentence_starts, "right") - 1
        )
        sentence_ends = offsets[sentence_starts] + end_ids_before
        buffers.append(
            _TokenBuffer(
                batch["doc_id"], ids, n_tokens + bounds[1:], n_tokens + sentence_ends
            )
        )
        n_tokens += len(ids)
        if n_tokens >= MAX_RUN_TOKENS:
            yield concat_buffers(buffers)
            buffers, n_tokens = [], 0
    if buffers:
        yield concat_buffers(buffers)


def _find_sentence_starts(pretokens: Pretokens) -> np.ndarray:
    """Find pre-tokens that start with a newline, or a space after sentence-ending punctuation."""
    starts = pretokens.bounds[:-1]
    first_byte, prev_byte, second_prev_byte = (
        pretokens.data.take(starts - n, mode="clip") for n in range(3)
    )
    follows_sentence = (
        _ENDS_SENTENCE[prev_byte]
        | _CLOSES[prev_byte] & _ENDS_SENTENCE[second_prev_byte]
    )
    return np.flatnonzero(
        (first_byte == ord("\n")) | (first_byte == ord(" ")) & follows_sentence
    )


def _find_candidate_cuts(
    run: _TokenBuffer, window: int, penalties: CutPenalties
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    bounds = np.sort(np.concatenate([[0], run.doc_ends, run.sentence_ends]))
    lengths = np.diff(bounds)
    step = max(1, window // 256)
    n_inner_cuts = np.where(
        lengths > min(penalties.long_sentence, window), (lengths - 1) // step, 0
    )
    inner_cuts = np.repeat(bounds[:-1], n_inner_cuts) + step * concat_ranges(
        1, n_inner_cuts
    )

    cuts_by_type = run.doc_ends, run.sentence_ends, inner_cuts
    costs = 0, penalties.between_sentences, penalties.within_sentence
    positions, first_idx = np.unique(np.concatenate(cuts_by_type), return_index=True)
    return (
        positions.tolist(),
        np.repeat(costs, list(map(len, cuts_by_type)))[first_idx].tolist(),
    )


def _split_into_pieces(
    run: _TokenBuffer, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    doc_bounds = np.concatenate([[0], run.doc_ends])
    bounds = np.union1d(cuts, doc_bounds)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": run.doc_ids.take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": to_binary(run.ids, bounds),
        }
    )
