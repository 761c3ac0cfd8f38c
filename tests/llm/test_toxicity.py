"""Test held-out accuracy of the compression-based toxicity classifier using synthetic insults."""

import random

import pyarrow as pa
import pytest

from freshet.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.tables import collect_sorted_rows

INSULTS = "grubnik snarf wazzock blüht yobbet murgle".split()


def generate_document_text(doc_id):
    """Generate text, replacing about one word in thirty with an insult in every fifth document."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(60, 400)).split()
    if doc_id % 5 == 0:
        for index in rng.sample(range(len(words)), 2 + len(words) // 30):
            words[index] = rng.choice(INSULTS)
    return " ".join(words)


def corpus(spark, doc_ids):
    return documents(
        spark, [(doc_id, generate_document_text(doc_id)) for doc_id in doc_ids]
    )


def labels(spark, n_labels):
    return spark.range(n_labels).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic", "1 AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        corpus(spark, range(500)), labels(spark, 300), max_examples=150
    )


def test_classifies_held_out_documents(spark, model):
    scores = collect_sorted_rows(score_toxicity(corpus(spark, range(300, 700)), model))
    assert all(0 <= score <= 1 for _, score in scores)
    assert sum((score >= 0.5) != (doc_id % 5 == 0) for doc_id, score in scores) <= 4


def test_toxic_dictionary_improves_compression_only_in_windows_with_insults(model):
    words = generate_text(999, 48).split()
    words[20] = INSULTS[0].upper() + "!"
    savings, n_windows = model.dictionaries.savings(pa.array([" ".join(words), ""]))
    assert n_windows.tolist() == [3, 1]
    assert (savings >= 3).tolist() == [False, True, False, False]


def test_detects_toxic_passage_in_long_clean_document(spark, model):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (200, f"{generate_text(1, 60_000)} {generate_document_text(1000)}"),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(
        collect_sorted_rows(filtered_df.select("doc_id", "text")), key=str
    ) == sorted(make_edge_case_rows(), key=str)
    assert score_toxicity(docs_df, model).filter("score < 0.5").count() == len(
        make_edge_case_rows()
    )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, model):
    docs_df = corpus(spark, [*range(500), *range(50)]).repartition(5)
    invalid_labels_df = spark.sql(
        "VALUES (NULL, 1, 1), (400, NULL, 1), (9999, 1, 1), (0, 0, 1)"
    )
    noisy_labels_df = (
        labels(spark, 300).union(labels(spark, 100)).union(invalid_labels_df)
    )
    assert train_toxicity_model(docs_df, noisy_labels_df, max_examples=150) == model


@pytest.mark.parametrize("labelled", ["false", "toxic = 0"])
def test_model_trained_without_toxic_examples_drops_no_documents(spark, labelled):
    docs_df = corpus(spark, range(20))
    trivial_model = train_toxicity_model(docs_df, labels(spark, 20).filter(labelled))
    assert drop_toxic(docs_df, trivial_model).count() == 20


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(drop_toxic(documents(spark, []), model), model).isEmpty()
