"""Word tokenization. A word is a lowercased run of letters, combining marks and digits.

Chinese and Japanese are written without spaces, so each of their characters counts as a word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.batches import hash_strings, lengths_to_offsets, concat_ranges

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = LETTERS + r"\p{N}"
# Hiragana and katakana letters, and the CJK unified ideographs.
UNSPACED_SCRIPTS = (
    r"\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}"
)


def split_words_sql(text_expr: str) -> str:
    """Return a SQL expression that splits a text into an array of words."""
    word_pattern = (
        f"[{LETTERS_AND_DIGITS}&&[^{UNSPACED_SCRIPTS}]]+|[{UNSPACED_SCRIPTS}]"
    )
    return f"regexp_extract_all(lower({text_expr}), r'{word_pattern}', 0)"


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has ``vocabulary[index[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word occurrence."""
        return hash_strings(self.vocabulary)[self.index]

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array, word_chars: str = LETTERS_AND_DIGITS) -> Words:
    """Split texts into words, tokenizing each distinct whitespace-delimited chunk only once."""
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded_chunks.dictionary)
    cleaned = pc.replace_substring_regex(lowercased, f"[^{word_chars}]+", " ")
    parts = pc.split_pattern(
        pc.replace_substring_regex(cleaned, f"[{UNSPACED_SCRIPTS}]", r" \0 "), " "
    )
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()

    word_offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    chunk_indices = encoded_chunks.indices.to_numpy()
    n_words = np.diff(word_offsets)[chunk_indices]
    index = words.indices.to_numpy()[
        concat_ranges(word_offsets[chunk_indices], n_words)
    ]
    return Words(
        words.dictionary, index, lengths_to_offsets(n_words)[chunks.offsets.to_numpy()]
    )
