"""Test assembled training sequences against the reference tokenizer's output."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from freshet.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    documents,
    sort_by_id_and_text,
    get_reference_token_ids,
    make_edge_case_rows,
    get_tokenizer_path,
)

TOKENIZER = "word_bpe_49k.json"
WINDOW = 128
END = 2
PAD = 70_000


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        documents(spark, make_edge_case_rows()),
        get_tokenizer_path(TOKENIZER),
        END,
        WINDOW,
    ).checkpoint()


def test_sequences_contain_all_tokens_and_are_right_padded(pieces):
    actual = []
    for row in assemble_sequences(pieces, PAD, WINDOW).orderBy("sequence_id").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [PAD] * (WINDOW - row.n_tokens)
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            actual += [(doc_id, token) for token in ids[start:end]]
    doc_ids, texts = zip(*sort_by_id_and_text(make_edge_case_rows()))
    encoded_docs = zip(doc_ids, get_reference_token_ids(TOKENIZER, texts))
    assert actual == [
        (doc_id, token) for doc_id, ids in encoded_docs for token in [*ids, END]
    ]


def test_shorter_window_raises_instead_of_truncating(pieces):
    with pytest.raises(SparkRuntimeException, match="longer window"):
        assemble_sequences(pieces, PAD, WINDOW // 2).collect()


def test_empty_input_returns_no_sequences(pieces):
    assert assemble_sequences(pieces.limit(0), PAD).isEmpty()
