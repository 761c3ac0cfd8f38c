"""Test benchmark overlap detection against a brute-force sliding-window search."""

import random
import re
from itertools import combinations, product

import pytest

from freshet.llm import decontamination
from freshet.llm.decontamination import (
    RULES,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    replaced,
)
from tests.tables import collect_sorted_rows

BENCHMARK_ITEMS = [
    generate_text(100 + n, size)
    for n, size in enumerate([4, 5, 7, 8, 12, 13, 14, 30, 45])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, enumerate(items), key="item_id")


def find_overlaps_brute_force(texts):
    for (doc_id, text), (item_id, item) in product(
        enumerate(texts), enumerate(BENCHMARK_ITEMS)
    ):
        doc_words, item_words = (
            re.findall(r"\w+", value.lower()) for value in (text, item)
        )
        width = min(13, len(item_words))
        max_mismatches = (width >= 13) + (width >= 8) - (width < 5)
        windows = [
            (i, mismatches)
            for i, j in product(
                range(len(doc_words) - width + 1), range(len(item_words) - width + 1)
            )
            if (
                mismatches := sum(
                    doc_words[i + k] != item_words[j + k] for k in range(width)
                )
            )
            <= max_mismatches
        ]
        if windows:
            starts, mismatch_counts = zip(*windows)
            yield doc_id, item_id, min(starts), max(starts) + width, min(
                mismatch_counts
            )


@pytest.mark.parametrize("rule", RULES)
def test_seed_masks_tolerate_substitutions_at_any_position(rule):
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.min_words - len(mask) + 1)
    ]
    for substituted in combinations(range(rule.min_words), rule.substitutions):
        assert any(placement.isdisjoint(substituted) for placement in placements)


@pytest.mark.parametrize("max_broadcast", [0, 100_000])
def test_overlaps_match_brute_force(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_broadcast)
    rng, texts = random.Random(1), []
    for seed in range(250):
        words = rng.choice(BENCHMARK_ITEMS).split()[rng.choice([0, 0, 1, 3]) :]
        edit_rate = rng.choice([0, 0.1, 0.2, 0.3])
        passage = replaced(
            " ".join(words), *(i for i in range(45) if rng.random() < edit_rate)
        )
        prefix, suffix = (
            generate_text(1000 * n + seed, rng.choice([0, 1, 20])) for n in (1, 2)
        )
        texts.append(f"{prefix}\n{passage.upper().replace(' ', ' | ')} {suffix}")
    expected = list(find_overlaps_brute_force(texts))
    assert 80 < len(expected) < 200 and {row[-1] for row in expected} == {0, 1, 2}
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(overlaps_df)
    )
    assert collect_sorted_rows(overlaps_df) == expected


def test_flags_trailing_passage_but_not_edge_case_rows(spark):
    contaminated_rows = [
        (200, f"{generate_text(1, 60_000)} {BENCHMARK_ITEMS[-1]}"),
        *[(201, f"{BENCHMARK_ITEMS[-1]} {BENCHMARK_ITEMS[-2]}")] * 2,
    ]
    docs_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    items_df = benchmark(spark, [None, "", "one", *BENCHMARK_ITEMS[-2:]])
    flags = collect_sorted_rows(flag_contaminated(docs_df, items_df.union(items_df)))
    assert [row for row in flags if row[1]] == [(200, True, 1), (201, True, 2)]
    assert len(flags) == len(dict(make_edge_case_rows() + contaminated_rows))
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(
        make_edge_case_rows()
    )


def test_drops_contaminated_document_with_null_id(spark):
    docs_df = documents(spark, [(None, BENCHMARK_ITEMS[-1]), (1, "clean")])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark(spark)), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_no_overlaps(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).isEmpty()
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[-1])])
    assert collect_sorted_rows(flag_contaminated(docs_df, benchmark(spark, []))) == [
        (1, False, 0)
    ]


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    n_seeds = 3_000_000
    n_positives = 1000
    n_negatives = 200_000
    seeds_df = spark.range(n_seeds).selectExpr("xxhash64(id) AS seed")
    probes_df = spark.range(-n_negatives, n_positives).selectExpr(
        "id", "xxhash64(id) AS seed"
    )
    candidates_df = decontamination._apply_bloom_filter(probes_df, seeds_df, n_seeds)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert true_positives == n_positives
    assert false_positives < n_negatives / 1000
