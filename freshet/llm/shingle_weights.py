"""Compute TF-IDF weights for word shingles from exact corpus-wide document frequencies.

One row per shingle would shuffle several times the input size. Instead, each block of texts
pre-aggregates its shingle counts and sends them, sorted and compressed, to the tasks that own their
hash ranges. Those tasks return the totals in the same order, so even a hot shingle found in a third
of all texts costs one entry per block. With many blocks, a multi-hop tree aggregation keeps
messages large and limits each task to ``MAX_FAN_OUT`` senders.
"""

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from freshet.llm.batches import (
    find_run_bounds,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
    to_binary,
)
from freshet.llm.sharing import share
from freshet.llm.weighted_minhash import WeightedMinHashSampler, band_keys
from freshet.llm.words import split_words

# Tolerance for the similarity threshold, because weights are serialised as float32.
ROUNDING = 1e-6

# With 4 MB blocks, one hop handles 34 GB of text and two hops handle 280 TB.
MAX_FAN_OUT = 8192

_REQUESTS = "sender BIGINT, hash_range BIGINT, shingles BINARY, frequencies BINARY"
_ANSWERS = "sender BIGINT, hash_range BIGINT, frequencies BINARY"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. Its weight is
    its term frequency times ``idf``. Texts are linked if their weighted Jaccard similarity is at
    least ``threshold``. The default bands have a false-negative rate of 1 in 14,000 at exactly 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    n_bands: int = 24
    samples_per_band: int = 5

    def idf(self, frequency: np.ndarray, n_texts: int) -> np.ndarray:
        """Return ``log((n + 1) / df)``, rescaled to between ``idf_floor`` and 1 (unique shingles).

        A floor of 0 gives standard IDF, where heavily duplicated text has negligible weight
        compared with any edit, so the largest near-duplicate clusters are missed.
        """
        normalised_idf = 1 - np.log(frequency) / np.log(n_texts + 1)
        return self.idf_floor + (1 - self.idf_floor) * normalised_idf


class CorpusSize(NamedTuple):
    """The number of distinct texts, their total size in bytes, and the number of blocks."""

    n_texts: int
    n_bytes: int
    n_blocks: int


def build_weighted_vectors(
    texts: DataFrame, corpus: CorpusSize, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles``, ``weights`` and LSH ``bands`` for distinct texts.

    ``texts`` must have ``doc_id`` and ``block`` columns. Two lossless optimisations apply: texts
    with too much weight in unique shingles to reach the threshold are pruned, and each remaining
    text's unique shingles are merged into one. ``rarity`` is a text's mean IDF, and ``size`` is
    its shingle count.
    """
    sampler = share(
        texts.sparkSession,
        WeightedMinHashSampler(config.n_bands * config.samples_per_band),
    )
    n_hops = next(n for n in itertools.count(1) if MAX_FAN_OUT**n >= corpus.n_blocks)
    fan_out = math.ceil(corpus.n_blocks ** (1 / n_hops))

    def count_shingles(block: pa.Table) -> pa.Table:
        postings = _build_postings(block, corpus, config.shingle_words)
        return _build_requests(
            block["block"][0], postings.shingles, np.bincount(postings.shingle), fan_out
        )

    blocks = texts.groupBy("block")
    responses = _lookup_corpus_frequencies(
        blocks.applyInArrow(count_shingles, _REQUESTS), fan_out, 1, n_hops
    )
    return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
        lambda block, block_responses: _vectorise_block(
            corpus, config, sampler.value, block, block_responses
        ),
        "doc_id BIGINT, rarity DOUBLE, size BIGINT, "
        "shingles BINARY, weights BINARY, bands ARRAY<BIGINT>",
    )


def _lookup_corpus_frequencies(
    requests: DataFrame, fan_out: int, hop: int, n_hops: int
) -> DataFrame:
    """Return the corpus-wide document frequencies of the shingles in each request.

    Each task aggregates one sender group's requests for one hash range. Before the last hop, it
    forwards the merged requests over narrower ranges and relays the responses to its senders.
    """

    def forward_requests(group: pa.Table) -> pa.Table:
        shingles, frequencies, _ = _merge_requests(group)
        return _build_requests(
            group["team"][0], shingles, frequencies, fan_out ** (hop + 1)
        )

    groups = requests.selectExpr("*", f"sender DIV {fan_out} AS team").groupBy(
        "hash_range", "team"
    )
    if hop == n_hops:
        return groups.applyInArrow(
            lambda group: _build_responses(group, None), _ANSWERS
        )
    responses = _lookup_corpus_frequencies(
        groups.applyInArrow(forward_requests, _REQUESTS), fan_out, hop + 1, n_hops
    )
    responses = responses.selectExpr("*", f"hash_range DIV {fan_out} AS wider_range")
    return groups.cogroup(responses.groupBy("wider_range", "sender")).applyInArrow(
        _build_responses, _ANSWERS
    )


class _Postings(NamedTuple):
    """A block's sorted distinct shingles and (text, shingle, count) postings, ordered by text."""

    shingles: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray


def _build_postings(
    block: pa.Table, corpus: CorpusSize, shingle_words: int
) -> _Postings:
    hashes, counts = [], []
    for batch in slice_batches(block.to_batches()):
        words = split_words(batch["text"])
        n_words = words.per_text()
        starts = words.offsets[:-1] + shingle_words * np.arange(len(n_words))
        padded = np.zeros(len(words.index) + shingle_words * len(n_words), np.uint64)
        padded[concat_ranges(starts, n_words)] = words.hashes()
        multipliers = mix64(np.arange(shingle_words)) | 1
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        hashes.append(
            mix64(np.correlate(padded, multipliers)[concat_ranges(starts, n_shingles)])
        )
        counts.append(n_shingles)
    # Truncate hashes to just enough bits for a collision rate below one in a million shingles.
    dropped_bits = max(0, 64 - 18 - corpus.n_bytes.bit_length())
    hashes = np.concatenate(hashes) >> dropped_bits << dropped_bits
    shingles, shingle_idx = np.unique(hashes, return_inverse=True)
    pairs, term_freq = np.unique(
        lengths_to_run_ids(np.concatenate(counts)) << 32 | shingle_idx,
        return_counts=True,
    )
    return _Postings(shingles, pairs >> 32, pairs & 0xFFFFFFFF, term_freq)


def _build_requests(
    sender: pa.Scalar, shingles: np.ndarray, frequencies: np.ndarray, n_ranges: int
) -> pa.Table:
    """Split sorted shingles and their partial counts into one request per hash range."""
    hash_range = (shingles >> 32) * n_ranges >> 32
    parts = [slice(*run) for run in find_run_bounds(hash_range)]
    return pa.table(
        {
            "sender": pa.repeat(sender, len(parts)),
            "hash_range": hash_range[[part.start for part in parts]].astype(np.int64),
            "shingles": _byte_shuffle(
                [np.diff(shingles[part], prepend=np.uint64(0)) for part in parts]
            ),
            "frequencies": _byte_shuffle([frequencies[part] for part in parts]),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct shingles, their summed counts, and each request's indices into them."""
    requested = [np.cumsum(deltas) for deltas in _byte_unshuffle(requests["shingles"])]
    shingles, inverse = np.unique(np.concatenate(requested), return_inverse=True)
    frequencies = np.bincount(
        inverse, np.concatenate(_byte_unshuffle(requests["frequencies"]))
    )
    return (
        shingles,
        frequencies,
        np.split(inverse, lengths_to_offsets(list(map(len, requested)))[1:-1]),
    )


def _build_responses(requests: pa.Table, heard: pa.Table | None) -> pa.Table:
    _, frequencies, request_indices = _merge_requests(requests)
    if heard is not None:
        frequencies = _concat_frequencies(heard)
    payloads = _byte_shuffle([frequencies[indices] for indices in request_indices])
    return requests.select(["sender", "hash_range"]).append_column(
        "frequencies", payloads
    )


def _concat_frequencies(responses: pa.Table) -> np.ndarray:
    """Concatenate the frequencies returned to one sender, in the order they were requested."""
    return np.concatenate(
        [np.zeros(0), *_byte_unshuffle(responses.sort_by("hash_range")["frequencies"])]
    )


def _vectorise_block(
    corpus: CorpusSize,
    config: SimilarityConfig,
    sampler: WeightedMinHashSampler,
    block: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    shingles, text_idx, shingle_idx, term_freq = _build_postings(
        block, corpus, config.shingle_words
    )
    doc_freq = _concat_frequencies(responses)[shingle_idx]
    tfidf = term_freq * config.idf(doc_freq, corpus.n_texts)
    unique_idx = np.flatnonzero(doc_freq == 1)
    total_weight = np.bincount(text_idx, tfidf, len(block))
    unique_weight = np.bincount(text_idx[unique_idx], tfidf[unique_idx], len(block))
    is_candidate = (
        total_weight - unique_weight > (config.threshold - ROUNDING) * total_weight
    )

    first_unique_idx = unique_idx[np.diff(text_idx[unique_idx], prepend=-1) > 0]
    tfidf[unique_idx] = 0
    tfidf[first_unique_idx] = unique_weight[text_idx[first_unique_idx]]
    keep_mask = is_candidate[text_idx] & (tfidf > 0)
    sizes = np.bincount(text_idx[keep_mask], minlength=len(block))[is_candidate]
    elements = shingles[shingle_idx[keep_mask]]
    weights = tfidf[keep_mask].astype(np.float32)

    bands = [
        band_keys(
            sampler.sample(elements[start:end], weights[start:end]), config.n_bands
        )
        for start, end in find_run_bounds(text_idx[keep_mask])
    ]
    return pa.table(
        {
            "doc_id": block["doc_id"].filter(is_candidate),
            "rarity": total_weight[is_candidate]
            / np.bincount(text_idx, term_freq, len(block))[is_candidate],
            "size": sizes,
            "shingles": to_binary(elements, lengths_to_offsets(sizes)),
            "weights": to_binary(weights, lengths_to_offsets(sizes)),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }
    )


def _byte_shuffle(arrays: list[np.ndarray]) -> pa.Array:
    """Compress integer arrays, splitting them into byte planes so unused bytes compress well."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = (array.astype("<u8").view(np.uint8).reshape(-1, 8).T for array in arrays)
    return pa.array([compress(plane.tobytes()) for plane in planes], pa.binary())


def _byte_unshuffle(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(payload), np.uint8) for payload in column.to_pylist()
    )
    return [plane.reshape(8, -1).T.ravel().view("<u8") for plane in planes]
