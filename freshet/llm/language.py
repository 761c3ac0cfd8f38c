"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams, using the longest n-gram length that has a match. The
score of a text is the sum of its word scores.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs
from freshet.llm.batches import (
    CLEAN_TEXT_SQL,
    Batches,
    from_binary,
    hash_byte_ranges,
    hash_strings,
    select_id_and_text,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
)
from freshet.llm.hash_table import MISSING, HashTable
from freshet.llm.sharing import share
from freshet.llm.words import LETTERS, split_words
from freshet.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 1000

_PART = 64


class _LogFrequencyTable:
    """A sparse table of per-language log frequencies for words or n-grams.

    Values are stored as the gain over an unseen feature, which is assigned half the frequency of
    the rarest feature.
    """

    def __init__(self, entries: pa.Table, languages: pa.Array):
        hashes = entries["feature"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        features, self._counts = np.unique(hashes, return_counts=True)
        frequencies = entries["share"].to_numpy()[order]
        self._table = HashTable.of(features, np.arange(len(features)))
        self._starts = lengths_to_offsets(self._counts)
        self._language = pc.index_in(entries["lang"], languages).to_numpy()[order]
        self._gain = np.log(2 * frequencies / frequencies.min(initial=1)).astype(
            np.float32
        )
        self._n_languages = len(languages)

    def mean_gains(
        self, hashes: np.ndarray, word_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return mean gains per word and language, and a mask of words with a known feature.

        Unknown features are excluded from the mean.
        """
        feature_idx = self._table.get(hashes)
        feature_idx, word_idx = (
            feature_idx[feature_idx != MISSING],
            word_idx[feature_idx != MISSING],
        )
        entry_idx = concat_ranges(self._starts[feature_idx], self._counts[feature_idx])
        flat_idx = (
            np.repeat(word_idx, self._counts[feature_idx]) * self._n_languages
            + self._language[entry_idx]
        )
        gains = np.bincount(
            flat_idx, self._gain[entry_idx], n_words * self._n_languages
        )
        n_known = np.bincount(word_idx, minlength=n_words)
        means = (
            gains.reshape(n_words, self._n_languages) / np.maximum(n_known, 1)[:, None]
        )
        return means, n_known > 0


class LanguageModel:
    """A model fit by ``train_language_model``. ``languages`` is sorted by descending word count."""

    def __init__(self, languages: list[str], words: pa.Table, ngrams: pa.Table):
        self.languages = languages
        self._words = _LogFrequencyTable(words, pa.array(languages, pa.string()))
        self._grams = _LogFrequencyTable(ngrams, pa.array(languages, pa.string()))

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per word and one column per language."""
        word_idx = np.arange(len(words))
        scores, is_known = self._words.mean_gains(
            hash_strings(words), word_idx, len(words)
        )
        unseen_idx = word_idx[~is_known]
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            ngrams = _grams(words.take(unseen_idx), length)
            scores[unseen_idx], is_known = self._grams.mean_gains(
                *ngrams, len(unseen_idx)
            )
            unseen_idx = unseen_idx[~is_known]
        return scores


def train_language_model(
    docs: DataFrame, max_words: int = 300_000, max_grams: int = 200_000
) -> LanguageModel:
    """Train a model on the word counts of ``text`` per ``lang``, ignoring rows with a null label.

    To bound its size, the model keeps the top ``max_words`` (word, language) pairs and the top
    ``max_grams`` (n-gram, language) pairs by relative frequency. Rarer words back off to n-grams.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{CLEAN_TEXT_SQL} AS text"
    )
    partial_counts = labelled.mapInArrow(
        _count_words, "lang STRING, feature STRING, n BIGINT"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "feature").agg(*exprs("sum(n) AS n"))
    )
    lang_totals = (
        word_counts.groupBy("lang")
        .agg(*exprs("sum(n) AS n"))
        .orderBy(F.desc("n"), "lang")
    )
    languages = [row.lang for row in lang_totals.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Split very long words into overlapping chunks so that no row holds all of their n-grams.
    chunk_pattern = f"(?=(.{{1,{_PART + MAX_NGRAM_LENGTH - 1}}})).{{1,{_PART}}}"
    chunks_sql = f"explode(regexp_extract_all(concat(' ', feature, ' '), '{chunk_pattern}')) AS part"
    ngrams_sql = ", ".join(
        f"slice(regexp_extract_all(part, '(?=(.{{{length}}}))'), 1, {_PART})"
        for length in range(1, MAX_NGRAM_LENGTH + 1)
    )
    ngrams = word_counts.selectExpr("lang", "n", chunks_sql)
    ngrams = ngrams.selectExpr("lang", "n", f"explode(concat({ngrams_sql})) AS feature")
    ngrams = (
        ngrams.filter("feature <> ' '")
        .groupBy("lang", "feature")
        .agg(*exprs("sum(n) AS n"))
    )
    return LanguageModel(
        languages,
        _select_top_features(word_counts.withColumn("kind", F.lit(0)), max_words),
        _select_top_features(
            materialize(ngrams).withColumn("kind", F.length("feature")), max_grams
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    is empty. Ties go to the language with more training words. Duplicate rows and rows with null
    ids are preserved.
    """
    identify = partial(_identify_batches, share(docs.sparkSession, model))
    return select_id_and_text(docs).mapInArrow(
        identify, "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _select_top_features(counts: DataFrame, n_entries: int) -> pa.Table:
    """Return the top hashed features by relative frequency within their language and ``kind``."""

    @F.arrow_udf("long")
    def hash_features(features: pa.Array) -> pa.Array:
        return pa.array(hash_strings(features).view(np.int64))

    totals = counts.groupBy("lang", "kind").agg(*exprs("sum(n) AS total"))
    frequencies = counts.join(F.broadcast(totals), ["lang", "kind"]).selectExpr(
        "lang", "feature", "n / total AS share", "floor(8 * log2(n / total)) AS level"
    )
    # Prefilter with a histogram cutoff; otherwise every partition sends its top N rows to one task.
    histogram = (
        frequencies.groupBy("level")
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_levels = histogram["level"].to_numpy()[
        lengths_to_offsets(histogram["count"].to_numpy())[:-1] < n_entries
    ]
    return (
        frequencies.filter(f"level >= {top_levels.min(initial=0)}")
        .select("lang", hash_features("feature").alias("feature"), "share")
        .orderBy(F.desc("share"), "feature", "lang")
        .limit(n_entries)
        .toArrow()
    )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], LETTERS)
        languages = batch["lang"].dictionary_encode()
        lang_idx = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words.per_text()
        )
        pairs, counts = np.unique(lang_idx << 32 | words.index, return_counts=True)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(pairs >> 32),
                "feature": words.vocabulary.take(pairs & 0xFFFFFFFF),
                "n": counts,
            }
        )


def _grams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every n-gram in the space-padded words."""
    data, bounds = from_binary(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_bounds = np.searchsorted(char_offsets, bounds)
    ngram_counts = np.maximum(np.diff(word_bounds) - length + 1, 0)
    starts = concat_ranges(word_bounds[:-1], ngram_counts)
    sizes = char_offsets[starts + length] - char_offsets[starts]
    return hash_byte_ranges(data, char_offsets[starts], sizes), lengths_to_run_ids(
        ngram_counts
    )


def _identify_batches(shared: Broadcast, batches: Batches) -> Batches:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_batches(batches):
        words = split_words(batch["text"], LETTERS)
        text_idx = lengths_to_run_ids(words.per_text())
        word_has_letter = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(
            False
        )
        has_letter = np.bincount(text_idx, word_has_letter[words.index], len(batch)) > 0
        predicted_idx = np.full(len(batch), len(model.languages))
        score = np.zeros(len(batch))
        if model.languages:
            scores = model.word_scores(words.vocabulary).T.copy()
            totals = np.array(
                [np.bincount(text_idx, row[words.index], len(batch)) for row in scores]
            )
            totals = totals[:, has_letter]
            predicted_idx[has_letter] = totals.argmax(axis=0)
            score[has_letter] = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predicted_idx),
                "score": score,
            }
        )
