"""Test sequence packing against exhaustive search and check that every token id round-trips."""

from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm import packing, shards
from freshet.llm.packing import CutPenalties, choose_cuts, pack_documents
from tests.llm.corpora import (
    documents,
    sort_by_id_and_text,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
)
from tests.tables import collect_sorted_rows

TOKENIZER_FILE = "word_bpe_49k.json"
END = 2


def collect_packed_pieces(docs_df, **options):
    pieces = pack_documents(
        docs_df, get_tokenizer_path(TOKENIZER_FILE), END, **options
    ).collect()
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=25)
)
@settings(deadline=None)
def test_choose_cuts_finds_minimum_cost(steps):
    positions = list(accumulate(gap for gap, _ in steps))
    penalties = dict(zip(positions, (cost for _, cost in steps)))

    @cache
    def min_cost(end):
        starts = [start for start in [0, *positions] if 0 < end - start <= 10]
        return end and min(
            min_cost(start) + 10 - (end - start) + penalties[end] for start in starts
        )

    cuts = choose_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert sum(10 - (b - a) + penalties[b] for a, b in pairwise(cuts)) == min_cost(
        positions[-1]
    )


@pytest.mark.parametrize("max_run", [1, 1 << 23])
def test_packs_every_token_once_in_order_without_gaps(spark, monkeypatch, max_run):
    monkeypatch.setattr(packing, "MAX_RUN_TOKENS", max_run)
    rows = sort_by_id_and_text(
        make_edge_case_rows()
        + [(n, generate_text(n, n % 90)) for n in range(1000, 1300)]
    )
    expected_ids = [
        [*ids, END]
        for ids in get_reference_token_ids(TOKENIZER_FILE, [text for _, text in rows])
    ]
    pieces = collect_packed_pieces(
        documents(spark, rows), window=512, shard_bytes=30_000
    )

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        assert len(piece.ids) == 4 * piece.length > 0
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert reconstructed == [
        (row[0], len(ids), ids) for row, ids in zip(rows, expected_ids)
    ]

    sequence_lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert offsets == (0, *accumulate(lengths[:-1]))
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 512 and np.mean(sequence_lengths) > 0.93 * 512
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark):
    def pack_texts(texts, **options):
        pieces = collect_packed_pieces(
            documents(spark, enumerate(texts)), window=10, **options
        )
        return [(piece.sequence_id, piece.doc_id, piece.length) for piece in pieces]

    short_texts = ["a b. c d e"] * 2 + ["a b. c d"]
    assert pack_texts(short_texts) == [(0, 0, 7), (1, 1, 7), (2, 2, 6)]
    low_sentence_penalty = CutPenalties(between_sentences=1)
    assert pack_texts(short_texts, penalties=low_sentence_penalty) == [
        (0, 0, 7),
        (0, 1, 3),
        (1, 1, 4),
        (1, 2, 6),
    ]
    assert pack_texts(["a b c d e f\ng h i j k l"]) == [(0, 0, 6), (1, 0, 7)]
    assert pack_texts(["a b c d e f g h i j k l"]) == [(0, 0, 10), (1, 0, 3)]


def test_shards_are_balanced_capped_and_independent_of_partitioning(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARDS", 10)
    docs_df = documents(spark, [(n**3 - 5000, "x" * 84) for n in range(200)])
    expected = [(n**3 - 5000, n // 20) for n in range(200)]
    for n_partitions in ("2", "13"):
        settings({"spark.sql.shuffle.partitions": n_partitions})
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        assert (
            collect_sorted_rows(
                shards.build_ordered_shards(docs_df, 1), "doc_id", "shard"
            )
            == expected
        )


def test_empty_input_returns_no_pieces(spark):
    assert collect_packed_pieces(documents(spark, [])) == []
