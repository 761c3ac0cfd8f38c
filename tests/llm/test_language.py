"""Test language identification on synthetic languages and against a reference scorer."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from freshet.llm.language import identify_languages, train_language_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.tables import collect_sorted_rows

SYLLABLES = {
    "aa": "ka lo mi ru ten sha",
    "bb": "ka lo éz qua dri vö",
    "cc": "ка ло ми ру тен ша",
}


def labelled(spark, seeds, n_words):
    rows = [
        (3 * seed + i, generate_text(seed, n_words + i, syllables))
        for seed in seeds
        for i, syllables in enumerate(SYLLABLES.values())
    ]
    lang_expr = f"array{tuple(SYLLABLES)}[int(doc_id % 3)] AS lang"
    return rows, documents(spark, rows).selectExpr("*", lang_expr)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("freshet.llm.language._PART", 3)
        return train_language_model(labelled(spark, range(10), 30)[1])


def test_word_scores_follow_backoff_rule(spark, model):
    def extract_features(word, order):
        padded = f" {word} "
        ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
        return [ngram for ngram in ngrams if ngram != " "] if order else [word]

    counts, totals = Counter(), Counter()
    for doc_id, text in labelled(spark, range(10), 30)[0]:
        lang = list(SYLLABLES)[doc_id % 3]
        for order in range(6):
            for word in re.findall(r"\w+", text):
                counts.update(
                    (order, feature, lang) for feature in extract_features(word, order)
                )
                totals[order, lang] += len(extract_features(word, order))
    probs = {key: count / totals[key[0], key[2]] for key, count in counts.items()}

    def compute_expected_scores(word):
        for order in (0, 5, 4, 3, 2, 1):
            floor = (
                min(prob for key, prob in probs.items() if bool(key[0]) == bool(order))
                / 2
            )
            log_ratios = [
                [
                    math.log(probs.get((order, feature, lang), floor) / floor)
                    for lang in model.languages
                ]
                for feature in extract_features(word, order)
            ]
            if known_ratios := [row for row in log_ratios if any(row)]:
                return [
                    sum(column) / len(known_ratios) for column in zip(*known_ratios)
                ]
        return [0, 0, 0]

    words = ["ka", "dri", "kalomirutenshaka", "xxézxx", "öx", "шашашашаша", "ωω"]
    for word, scores in zip(words, model.word_scores(pa.array(words))):
        assert scores.tolist() == pytest.approx(
            compute_expected_scores(word), abs=1e-5
        ), word


def test_full_and_small_vocabulary_models_identify_held_out_texts(spark, model):
    _, held_out_df = labelled(spark, range(100, 200), 6)
    small_model = train_language_model(
        labelled(spark, range(10), 30)[1], max_words=0, max_grams=500
    )
    for language_model in (model, small_model):
        predictions_df = identify_languages(held_out_df.drop("lang"), language_model)
        predictions_df = predictions_df.join(
            held_out_df.select("doc_id", "lang"), "doc_id"
        )
        assert (
            predictions_df.filter(
                "lang = lang_pred AND score BETWEEN 0.5 AND 1"
            ).count()
            >= 297
        )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*make_edge_case_rows(), (200, "12 ́ ½"), (201, "ωω")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    undetermined_ids = sorted(
        row.doc_id for row in predictions if row[1:] == ("und", 0)
    )
    assert undetermined_ids == [0, 1, 2, 3, 4, 200]
    assert (201, "cc", pytest.approx(1 / 3)) in map(tuple, predictions)


def test_ignores_null_labels_and_handles_empty_input(spark, model):
    unlabelled_df = documents(spark, make_edge_case_rows()).selectExpr(
        "*", "if(doc_id < 3, 'x', NULL) AS lang"
    )
    empty_model = train_language_model(unlabelled_df.filter("doc_id >= 0"))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "ka")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).isEmpty()
