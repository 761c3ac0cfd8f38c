"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from freshet.llm import queries
from tests.compare import get_data_folder
from tests.llm.corpora import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    replaced,
    get_tokenizer_path,
)
from tests.llm.test_secret_scan import BASIC_RULES, find_basic_secret_spans
from tests.llm.test_toxicity import generate_document_text
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pandas()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_token_counts(spark, folder, docs):
    encode = sentencepiece.SentencePieceProcessor(
        get_tokenizer_path("piece_bpe_32k.model")
    ).encode
    assert collect_sorted_rows(queries.document_token_counts(spark, folder)) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in zip(docs.doc_id, docs.text, encode(list(docs.text)))
    ]


def test_secret_digests(spark, folder, docs):
    for row, text in zip(
        collect_sorted_rows(queries.document_secrets(spark, folder)),
        docs.text,
        strict=True,
    ):
        spans = find_basic_secret_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASIC_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_packed_piece_and_token_file_checksums(spark, folder, docs):
    ids_by_doc = dict(
        zip(docs.doc_id, get_reference_token_ids("word_bpe_49k.json", list(docs.text)))
    )
    pieces = queries.packed_sequences(spark, folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            [*ids_by_doc[piece.doc_id], 2][piece.start :][: piece.length]
        )
    n_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.98 * 4096 * len({piece.sequence_id for piece in pieces})
    index = collect_sorted_rows(
        queries.token_file_index(spark, folder), "doc_id", "ids_crc32"
    )
    assert index == [(doc_id, crc32([*ids, 1])) for doc_id, ids in ids_by_doc.items()]


def test_language_accuracy_on_held_out_split(spark, folder, docs):
    predictions = queries.document_languages(spark, folder).toPandas().merge(docs)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_toxicity_error_rates_on_held_out_split(spark):
    folder = get_data_folder("sf0.1")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    predictions = queries.document_toxicity(spark, folder).toPandas().merge(labels)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id
    ]
    flag_rate_by_label = (
        predictions[predictions.held_out].groupby("toxic").predicted.mean()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01


def write_tables(folder, texts, labels, items):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    write_parquet(
        "documents",
        doc_id=ids,
        text=texts,
        n_chars=pa.compute.utf8_length(texts).cast("int64"),
    )
    write_parquet(
        "labels", doc_id=ids[: len(labels)], toxic=pa.array(labels, pa.int32())
    )
    write_parquet(
        "benchmark", item_id=ids[: len(items)], text=pa.array(items, pa.string())
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with 200 labelled documents, two duplicates, a benchmark leak and a fake password."""
    item = generate_text(5000, 30)
    texts = [generate_document_text(n) for n in range(200)] + [generate_text(5001, 300)]
    texts += [
        texts[1],
        replaced(texts[200], 9),
        f"{generate_text(5002, 99)} {replaced(item, 8, 16, 24)}",
    ]
    texts += ["ka lo password: hunter22 mi"]
    labels = [int(n % 5 == 0) for n in range(200)]
    return write_tables(tmp_path_factory.mktemp("planted"), texts, labels, [item])


def test_pipeline_applies_every_stage(spark, planted):
    pieces = corpus_pipeline.run(spark, planted).collect()
    assert {piece.doc_id for piece in pieces} == {
        *(n for n in range(200) if n % 5),
        200,
        204,
    }
    [redacted_ids] = get_reference_token_ids(
        "word_bpe_49k.json", ["ka lo password: [REDACTED] mi"]
    )
    assert [piece.ids_crc32 for piece in pieces if piece.doc_id == 204] == [
        crc32([*redacted_ids, 2])
    ]


def test_stages_handle_edge_cases_and_preserve_schema(spark, planted, tmp_path):
    rows = [*make_edge_case_rows(), (200, "token=MadeUpForTheTest")]
    input_df = docs_df = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    pieces_df = corpus_pipeline.pack(spark, docs_df, planted)
    assert {piece.doc_id for piece in pieces_df.collect()} == dict(rows).keys() - {
        1,
        None,
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()
