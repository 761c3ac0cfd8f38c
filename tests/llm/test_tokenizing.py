"""Test word splitting, hashing and cached tokenization against Python and tokenizer libraries."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from freshet.llm import token_counts, tokenizing
from freshet.llm.batches import hash_strings
from freshet.llm.hash_table import MISSING, HashTable
from freshet.llm.tokenizing import Tokenizer
from freshet.llm.words import split_words, split_words_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    get_tokenizer_path,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*" \n\t\r.,!?'#:;*&%$<|>-1aZéß▁ \u0085 　́Σ漢😀", "the", "'s", "<s>"]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def both_ways(name):
    path = get_tokenizer_path(name)
    if name.endswith(".model"):
        return (
            Tokenizer.from_file(path),
            sentencepiece.SentencePieceProcessor(path).encode,
        )
    model = tokenizers.Tokenizer.from_file(path)
    return (
        Tokenizer.from_file(path),
        lambda text: model.encode(text, add_special_tokens=False).ids,
    )


def tokenize_with_cache(tokenizer, texts):
    pretokens = tokenizer.split(pa.array(["skipped", *texts]).slice(1))
    ids, offsets = tokenizer.ids(pretokens)
    return [part.tolist() for part in np.split(ids, offsets[pretokens.offsets[1:-1]])]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(texts=tricky_texts)
@settings(max_examples=300, deadline=None)
def test_cached_token_ids_match_reference_tokenizer(name, texts):
    tokenizer, encode = both_ways(name)
    assert tokenize_with_cache(tokenizer, texts) == list(map(encode, texts))


@pytest.mark.parametrize("limit", ["CACHED_PRETOKENS", "CACHED_IDS"])
def test_cache_eviction_preserves_token_ids(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 50)
    tokenizer, (_, encode) = Tokenizer.from_file(
        get_tokenizer_path(TOKENIZER_FILES[1])
    ), both_ways(TOKENIZER_FILES[1])
    for text in (
        generate_text(seed, n_words)
        for seed, n_words in enumerate([30, 30, 400, 5, 30])
    ):
        assert tokenize_with_cache(tokenizer, [text]) == [encode(text)]


def test_rejects_tokenizer_not_splittable_on_spaces():
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[2]))
    model.normalizer = tokenizers.normalizers.Strip()
    with pytest.raises(ValueError, match="joins text across spaces"):
        Tokenizer(".json", model.to_str().encode())


@given(st.sets(st.integers(0, 40) | st.integers(0, 2**20).map(lambda n: n << 40)))
@settings(deadline=None)
def test_hash_table_lookup_handles_collisions(keys):
    keys = np.array(sorted(keys), np.uint64)
    table = HashTable.of(keys[::2], np.arange(len(keys))[::2])
    assert table.get(keys).tolist() == [
        MISSING if n % 2 else n for n in range(len(keys))
    ]


def test_hashes_are_sensitive_to_length_and_order():
    strings = ["", "\0", "\0" * 8, "\0" * 9, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    strings += ["x" * 8 + text for text in strings]
    assert len(set(hash_strings(pa.array(strings * 2)))) == len(strings)


def test_arrow_and_sql_word_splitting_match_reference_regex(spark):
    texts = [text for text in EDGE_CASE_TEXTS[1:] if "Σ" not in text] + ["Éé_ß-1½ a.b"]
    pattern = r"(?V1)[\p{L}\p{M}\p{N}--\p{Han}--\p{Hiragana}]+|[\p{Han}\p{Hiragana}]"
    expected = [regex.findall(pattern, text.lower()) for text in texts]
    words = split_words(pa.array(texts))
    arrow_words = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.index)
    )
    assert arrow_words.to_pylist() == expected
    sql_words_df = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .selectExpr(split_words_sql("text"))
    )
    assert [row[0] for row in sql_words_df.collect()] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_token_counts_match_reference_tokenizer(spark, name):
    rows, (_, encode) = make_edge_case_rows(), both_ways(name)
    counts = token_counts.count_tokens(
        documents(spark, rows), get_tokenizer_path(name)
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts), key=str) == sorted(expected, key=str)


def test_caches_frequent_pretokens_and_counts_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_MERGE", 2)
    texts = [
        f"{generate_text(seed, 40)}{' unaccountably often' * 50}" for seed in range(12)
    ]
    docs_df = documents(spark, enumerate(texts))
    path = get_tokenizer_path(TOKENIZER_FILES[0])
    tokenizer, encode = both_ways(TOKENIZER_FILES[0])
    length_cache = token_counts.build_pretoken_length_cache(docs_df, path, n_entries=2)
    lengths = length_cache.get(
        tokenizer.split(pa.array(["unaccountably often ka"])).hashes
    )
    assert lengths.tolist() == [len(encode("unaccountably")), 1, MISSING]

    counts_df = token_counts.count_tokens(docs_df, path, length_cache)
    assert get_physical_plan(counts_df).count("Exchange") == get_physical_plan(
        docs_df
    ).count("Exchange")
    assert [row.n_tokens for row in sorted(counts_df.collect())] == [
        len(encode(t)) for t in texts
    ]


def test_empty_input_returns_no_counts(spark):
    assert token_counts.count_tokens(
        documents(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
    ).isEmpty()
