"""Tokenization with a pre-token cache that each Python worker reuses across tasks.

A pre-token is a span of text, usually a word with its leading space, that no token crosses. A
text's token ids are the concatenated ids of its pre-tokens, so the tokenizer library is only called
on a cache miss. The cache is keyed by a 64-bit hash of the pre-token.
"""

import os
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from freshet.llm.batches import (
    from_binary,
    hash_byte_ranges,
    lengths_to_offsets,
    concat_ranges,
)
from freshet.llm.hash_table import MISSING, HashTable
from freshet.llm.sharing import share

ID_TYPE = "<u4"

# A worker's cache is reset when it reaches either limit. Together they amount to about 50 MB.
CACHED_PRETOKENS = 1 << 20
CACHED_IDS = 5 << 20

_PRETOKENS_PER_CALL = 4096
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))

# Appended to a SentencePiece model, this message sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

# Covers every kind of split boundary, next to the characters that tokenizers most often merge.
_PROBE = "  It's one, of the.\nTwo:  3 4;\n\n five?! \n\tété  x▁ ́y... <s> a#b$c%d&e*f "


class Pretokens(NamedTuple):
    """Pre-token ``i`` is ``data[bounds[i]:bounds[i + 1]]``; text ``t`` starts at ``offsets[t]``."""

    data: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class Tokenizer:
    """A ``tokenizers`` or ``sentencepiece`` model that adds no special tokens and never truncates.

    Raises ``ValueError`` if the model's tokens span words, as they cannot be cached by pre-token.
    """

    def __init__(self, suffix: str, model_bytes: bytes):
        if suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
            no_prefix_processor = sentencepiece.SentencePieceProcessor(
                model_proto=model_bytes + _NO_DUMMY_PREFIX
            )
            self.highest_id = processor.vocab_size() - 1
            self._prefix = "" if processor.normalize("a") == "a" else " "
            self._encode = lambda strings: no_prefix_processor.encode(
                strings, num_threads=1
            )
            expected = processor.encode(_PROBE)
        elif suffix == ".json":
            # A task has one core, so the library must not start a thread per host core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(model_bytes)
            model.no_truncation()
            model.no_padding()
            self.highest_id = max(model.get_vocab().values())
            self._prefix = ""
            self._encode = lambda strings: [
                encoding.ids
                for encoding in model.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            [expected] = self._encode([_PROBE])
        else:
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not {suffix!r}"
            )
        self._empty_cache(0)
        if self.ids(self.split(pa.array([_PROBE])))[0].tolist() != expected:
            raise ValueError("this tokenizer joins text across spaces or punctuation")

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file."""
        return cls(Path(path).suffix, Path(path).read_bytes())

    def split(self, texts: pa.Array) -> Pretokens:
        """Split into pre-tokens where whitespace begins, and between a letter and punctuation."""
        if self._prefix:
            prefixed = pc.binary_join_element_wise(
                self._prefix, texts.cast(pa.string()), ""
            )
            texts = pc.if_else(pc.equal(texts, ""), "", prefixed)
        data, text_bounds = from_binary(texts)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
            prev_bytes > ord(" ")
        )
        # Non-ASCII whitespace and SentencePiece's whitespace marker have these UTF-8 lead bytes.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(next_bytes))
        is_boundary[punct_indices[_IS_LETTER[prev_bytes[punct_indices]]] + 1] = True
        is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        hashes = hash_byte_ranges(data, bounds[:-1], np.diff(bounds))
        return Pretokens(data, bounds, hashes, np.searchsorted(bounds, text_bounds))

    def lengths(self, pretokens: Pretokens, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token selected by ``indices``."""
        entries = self._entries(pretokens, indices)
        return self._starts[entries + 1] - self._starts[entries]

    def ids(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each pre-token's offset into them."""
        entries = self._entries(pretokens, np.arange(len(pretokens.hashes)))
        starts = self._starts[entries]
        lengths = self._starts[entries + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _empty_cache(self, min_capacity: int) -> None:
        self._table = HashTable(max(CACHED_PRETOKENS, min_capacity))
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, ID_TYPE)

    def _entries(self, pretokens: Pretokens, indices: np.ndarray) -> np.ndarray:
        """Return the cache index of each selected pre-token, encoding and caching any misses."""
        hashes = pretokens.hashes[indices]
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries == MISSING)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        if len(new_hashes) > self._table.room or len(self._ids) > CACHED_IDS:
            self._empty_cache(len(np.unique(hashes)))
            return self._entries(pretokens, indices)

        data = pretokens.data.tobytes()
        new_indices = indices[misses[first_indices]]
        spans = zip(
            pretokens.bounds[new_indices].tolist(),
            pretokens.bounds[new_indices + 1].tolist(),
        )
        lengths, ids = [], [self._ids]
        for batch in batched(spans, _PRETOKENS_PER_CALL):
            encoded = self._encode([data[start:end].decode() for start, end in batch])
            lengths.extend(map(len, encoded))
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
        new_entries = len(self._starts) - 1 + np.arange(len(new_hashes))
        self._starts = np.concatenate(
            [self._starts[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate(ids)
        self._table.add(new_hashes, new_entries)
        entries[misses] = new_entries[inverse]
        return entries


class _SerializedTokenizer:
    """Pickles as the model file's contents (a few megabytes) and unpickles as a ``Tokenizer``."""

    def __init__(self, path: str):
        self._file = Path(path).suffix, Path(path).read_bytes()

    def __reduce__(self) -> tuple:
        return Tokenizer, self._file


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer, one instance per worker. Only the driver needs the model file."""
    return share(spark, _SerializedTokenizer(path))


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text and return the updated token ids and text offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
