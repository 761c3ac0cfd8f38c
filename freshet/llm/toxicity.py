"""Toxicity classification by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Each window of a text is
compressed with both, and the bytes saved by the toxic dictionary are the toxicity signal.

Most of a toxic document is ordinary text, and its few discriminative words save fewer bytes than
random subword matches do. Two techniques reduce this noise. Text is compressed as a sequence of
eight-byte word hashes, so that only whole words match. And each dictionary holds its class's
discriminative words followed by the same common words, so that random matches favour neither class.
"""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs
from freshet.llm.batches import (
    CLEAN_TEXT_SQL,
    Batches,
    select_id_and_text,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    slice_batches,
)
from freshet.llm.words import split_words
from freshet.session import materialize

WINDOW_WORDS = 16
# A text is scored on its most toxic span of this many windows, so clean text cannot dilute it.
WINDOWS_PER_SPAN = 16

_N_COMMON_WORDS = 512
_N_DISCRIMINATIVE_WORDS = 4096
# A word is discriminative for a class if it is this many times as frequent there and the difference
# is significant: its log-likelihood ratio must reach the log of the number of examples.
_MIN_RATIO = 8
# Candidate thresholds for calibration: the minimum bytes saved for a window to count.
_MIN_SAVINGS = (1, 2, 3, 4, 6, 8)
# Zstandard stores a window uncompressed unless it shrinks by a margin, which this padding ensures.
_TAIL_PADDING = bytes(16)
_RIDGE = 0.1


class CompressionDictionaries(NamedTuple):
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved by the toxic dictionary per window, and window counts per text."""
        words = split_words(texts)
        n_windows = np.maximum(-(-words.per_text() // WINDOW_WORDS), 1)
        text_indices = lengths_to_run_ids(n_windows)
        starts = words.offsets[text_indices] + WINDOW_WORDS * concat_ranges(
            0, n_windows
        )
        ends = np.minimum(starts + WINDOW_WORDS, words.offsets[text_indices + 1])
        hash_bytes = words.hashes().astype("<u8").tobytes()
        windows = [
            hash_bytes[8 * start : 8 * end] + _TAIL_PADDING
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        toxic_lengths, ordinary_lengths = (
            _compressed_lengths(dict_bytes, windows) for dict_bytes in self
        )
        return ordinary_lengths - toxic_lengths, n_windows


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and logistic regression weights."""

    dictionaries: CompressionDictionaries
    min_saving: int
    weights: tuple[float, ...]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _build_features(*self.dictionaries.savings(texts), self.min_saving)
        return _sigmoid((features * self.weights).sum(axis=1))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks by ``doc_id`` as ``toxic`` (1) or not (0).

    At most ``max_examples`` documents per class are sampled by a hash of their ids, and calibration
    reweights them to the true class proportions. Null ids and labels are ignored. An id is toxic if
    any of its labels is, and duplicate ids use ``max(text)``. Without toxic examples every text
    scores below 0.5.
    """
    texts = select_id_and_text(docs)
    doc_labels = materialize(
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("any(boolean(toxic)) AS toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_samples = (
        doc_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = texts.join(
        F.broadcast(reduce(DataFrame.union, class_samples)), "doc_id"
    )
    examples = materialize(
        sampled_docs.groupBy("doc_id", "toxic").agg(*exprs("max(text) AS text"))
    )
    dictionaries = _train_dictionaries(examples)
    class_counts = doc_labels.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)"
    ).first()
    return ToxicityModel(
        dictionaries, *_calibrate(dictionaries, examples, np.array(class_counts))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for every row.

    Null and empty texts score the same as any text with no toxicity signal. Duplicate rows and rows
    with null ids are preserved.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns. Does not shuffle."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.scores(batch["text"]) for batch in batches])
        )

    return score(F.expr(CLEAN_TEXT_SQL))


def _train_dictionaries(examples: DataFrame) -> CompressionDictionaries:
    occurrences = examples.mapInArrow(
        _extract_word_occurrences, "toxic BOOLEAN, word BIGINT, context BIGINT"
    ).distinct()
    counts = materialize(
        occurrences.groupBy("word").agg(
            *exprs("count_if(toxic) AS toxic", "count_if(NOT toxic) AS ordinary")
        )
    )
    n_examples = examples.count()
    totals = counts.selectExpr(
        "nvl(sum(toxic), 0) + 1", "nvl(sum(ordinary), 0) + 1"
    ).first()
    priors = {
        name: f"{total / sum(totals)}D"
        for name, total in zip(CompressionDictionaries._fields, totals)
    }
    log_likelihood_ratio = " + ".join(
        f"nvl({name} * ln({name} / ({priors[name]} * (toxic + ordinary))), 0)"
        for name in priors
    )

    def is_discriminative_sql(target: str, other: str) -> str:
        ratio_condition = (
            f"{target} / {priors[target]} >= {_MIN_RATIO} * {other} / {priors[other]}"
        )
        return f"{ratio_condition} AND {log_likelihood_ratio} >= ln({n_examples + 1})"

    def encode_top_words(condition: str, sort_expr: str, n_words: int) -> bytes:
        top_words = (
            counts.filter(condition)
            .orderBy(F.expr(sort_expr).desc(), "word")
            .take(n_words)
        )
        return np.array([row.word for row in top_words], "<i8").tobytes()

    class_conditions = is_discriminative_sql(
        "toxic", "ordinary"
    ), is_discriminative_sql("ordinary", "toxic")
    common_words = encode_top_words(
        f"NOT ({' OR '.join(class_conditions)})", "toxic + ordinary", _N_COMMON_WORDS
    )
    # Zstandard ignores a dictionary under eight bytes, and never matches its first or last bytes.
    padding = b"\xff" * 8
    return CompressionDictionaries(
        *(
            padding
            + encode_top_words(condition, log_likelihood_ratio, _N_DISCRIMINATIVE_WORDS)
            + common_words
            + padding
            for condition in class_conditions
        )
    )


def _extract_word_occurrences(batches: Batches) -> Batches:
    """Yield each word's first occurrence per text, with a neighbour hash to deduplicate copies."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        text_indices = lengths_to_run_ids(words.per_text())
        hashes = words.hashes()
        _, first_indices = np.unique(
            text_indices << 32 | words.index, return_index=True
        )
        positions = np.arange(len(text_indices)) + text_indices + 1
        padded_hashes = np.zeros(len(text_indices) + len(batch) + 1, np.uint64)
        padded_hashes[positions] = hashes
        context = (
            mix64(padded_hashes[positions[first_indices] - 1])
            + padded_hashes[positions[first_indices] + 1]
        )
        yield pa.record_batch(
            {
                "toxic": batch["toxic"].take(text_indices[first_indices]),
                "word": hashes[first_indices].view(np.int64),
                "context": (context >> 32).view(np.int64),
            }
        )


def _calibrate(
    dictionaries: CompressionDictionaries, examples: DataFrame, class_counts: np.ndarray
) -> tuple[int, tuple[float, ...]]:
    """Return the savings threshold and logistic weights with the lowest training loss."""
    extract_features = partial(_extract_batch_features, dictionaries)
    rows = examples.mapInArrow(
        extract_features, "doc_id BIGINT, toxic BOOLEAN, evidence ARRAY<DOUBLE>"
    )
    rows = rows.toArrow().sort_by("doc_id")
    features = rows["evidence"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(rows), len(_MIN_SAVINGS), 3)
    labels = rows["toxic"].to_numpy().astype(int)
    if not labels.any():
        return _MIN_SAVINGS[0], (-np.log(len(labels) + 2), 0.0, 0.0)
    sample_weights = class_counts[labels] / np.bincount(labels)[labels]
    sample_weights /= sample_weights.mean()
    fits = [
        _fit_logistic(matrix, labels, sample_weights)
        for matrix in features.swapaxes(0, 1)
    ]
    (_, weights), min_saving = min(zip(fits, _MIN_SAVINGS))
    return min_saving, weights


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by damped Newton steps and return its loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + _RIDGE * weights
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
        weights = min((weights - step / 2**n for n in range(6)), key=loss)
    return loss(weights), tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compressed_lengths(dict_bytes: bytes, windows: list[bytes]) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(dict_bytes), strategy=zstandard.STRATEGY_GREEDY, min_match=6
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _build_features(
    savings: np.ndarray, n_windows: np.ndarray, min_saving: int
) -> np.ndarray:
    """Build per-text features: intercept and sqrt of the top span's total and mean savings."""
    offsets = lengths_to_offsets(n_windows)
    cumulative_savings = lengths_to_offsets(np.where(savings >= min_saving, savings, 0))
    starts = np.arange(len(savings))
    ends = np.minimum(starts + WINDOWS_PER_SPAN, np.repeat(offsets[1:], n_windows))
    max_savings = np.maximum.reduceat(
        cumulative_savings[ends] - cumulative_savings[starts], offsets[:-1]
    )
    savings_per_window = max_savings / np.minimum(n_windows, WINDOWS_PER_SPAN)
    return np.column_stack(
        [np.ones(len(max_savings)), np.sqrt(max_savings), np.sqrt(savings_per_window)]
    )


def _extract_batch_features(
    dictionaries: CompressionDictionaries, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        savings = dictionaries.savings(batch["text"])
        features = np.hstack(
            [_build_features(*savings, min_saving) for min_saving in _MIN_SAVINGS]
        )
        yield batch.select(["doc_id", "toxic"]).append_column(
            "evidence", pa.array(list(features))
        )
