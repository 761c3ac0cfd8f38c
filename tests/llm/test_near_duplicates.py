"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from freshet.llm import near_duplicates, shingle_weights
from freshet.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from freshet.llm.shingle_weights import SimilarityConfig
from freshet.llm.tiles import CELL_KEY, replicate_to_cells
from freshet.llm.weighted_minhash import WeightedMinHashSampler
from freshet.operators import joins
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, replaced
from tests.tables import collect_sorted_rows


def cluster_brute_force(texts, idf_floor=0.5):
    counts = {}
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )

    def sum_weights(shingles):
        smoothed_n_docs = len(counts) + 1
        return sum(
            count
            * (
                idf_floor
                + (1 - idf_floor)
                * math.log(smoothed_n_docs / doc_frequency[shingle], smoothed_n_docs)
            )
            for shingle, count in shingles.items()
        )

    cluster_ids = [texts.index(text) for text in texts]
    for a, b in combinations(counts, 2):
        cluster_pair = cluster_ids[texts.index(a)], cluster_ids[texts.index(b)]
        if cluster_pair[0] != cluster_pair[1] and (
            intersection := counts[a] & counts[b]
        ):
            if sum_weights(intersection) >= 0.8 * sum_weights(counts[a] | counts[b]):
                cluster_ids = [
                    min(cluster_pair) if old_id in cluster_pair else old_id
                    for old_id in cluster_ids
                ]
    return cluster_ids


def generate_near_duplicate_texts():
    """Generate texts derived from one another by random edits, mixed with unrelated texts."""
    rng = random.Random(5)
    texts = [generate_text(seed, 150) for seed in range(20)]
    for n_variants, base_text in [(130, texts[0]), (12, texts[1]), (3, texts[2])]:
        variants = [base_text]
        for i in range(n_variants):
            positions = rng.sample(range(150), rng.choice([1, 1, 2, 3, 4]))
            variants.append(replaced(rng.choice(variants), *positions, mark=f"z{i}x"))
        texts += variants
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    expected = cluster_brute_force(texts)
    assert 25 < len(set(expected)) < len(texts) - 60
    actual = collect_sorted_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts)))
    )
    assert actual == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_small_block_tile_bucket_and_fan_out_limits_preserve_clusters(
    spark, monkeypatch
):
    limits = {
        "BLOCK_BYTES": 4000,
        "TILE_SHINGLES": 2000,
        "CROWDED_BUCKET": 2,
        "MAX_SALTED_KEYS": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(near_duplicates, name, value)
    monkeypatch.setattr(shingle_weights, "MAX_FAN_OUT", 4)
    texts = generate_near_duplicate_texts()
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert [row[1] for row in collect_sorted_rows(clusters_df)] == cluster_brute_force(
        texts
    )


def test_idf_downweights_common_boilerplate(spark):
    common = generate_text(1, 200)
    rare = generate_text(2, 200)
    texts = [
        f"{rare if n < 2 else common} {generate_text(10 + n, 16)}" for n in range(40)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(idf_floor=0)
    )
    assert [row[1] for row in collect_sorted_rows(clusters_df)] == [0, 0, *range(2, 40)]


@pytest.mark.parametrize("scale", [0.01, 1, 100])
@pytest.mark.parametrize("n_elements", [3, 5000])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale, n_elements):
    a, b = scale * np.random.default_rng(n_elements).uniform(0.1, 3, (2, n_elements))
    sampler = WeightedMinHashSampler(1000)
    elements = np.arange(n_elements, dtype=np.uint64)
    collision_rate = np.mean(
        sampler.sample(elements, a) == sampler.sample(elements[::-1], b[::-1])
    )
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05
    )


def test_each_probe_pair_is_assigned_to_exactly_one_small_cell(spark):
    members_df = spark.range(120).selectExpr(
        "id", "id % 2 AS pool", "1 AS size", "id < 30 AS probe"
    )
    cells = {}
    for row in replicate_to_cells(members_df, "id", 8).collect():
        cells.setdefault(tuple(row[name] for name in CELL_KEY), []).append(row)
    candidate_pairs = [
        (a.id, b.id)
        for (_, left_tile, right_tile), rows in cells.items()
        for a, b in combinations(sorted(rows), 2)
        if {a.tile, b.tile} == {left_tile, right_tile}
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a in range(30) for b in range(a + 2, 120, 2)
    ]
    assert max(map(len, cells.values())) < 30


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_deduplication_handles_edge_cases_and_preserves_schema(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    rows = make_edge_case_rows()
    duplicates = [
        (200, replaced(dict(rows)[100], 7, 59_000)),
        (201, "ONE!"),
        (202, "?!"),
    ]
    docs_df = documents(spark, rows + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = set(rows) - {(1, ""), (None, "no id")}
    assert Counter(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
