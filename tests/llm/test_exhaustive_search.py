"""Test the three similarity searches on full tables against brute-force reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from freshet.llm import queries
from tests.compare import assert_same_rows, get_data_folder


def run_reference_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql).arrow())


def test_lsh_banding_finds_all_near_duplicates(spark):
    folder = get_data_folder("sf0.01")
    expected = run_reference_sql(folder, queries.NEAR_DUPLICATE_CLASSES_SQL)
    assert set(expected["kept"].to_pylist()) == {True, False}
    assert_same_rows(queries.near_duplicate_classes(spark, folder), expected)


def test_seed_matching_finds_all_benchmark_passages(spark):
    folder = get_data_folder("sf0.01")
    expected = run_reference_sql(folder, queries.BENCHMARK_CONTAMINATION_SQL)
    assert set(expected["contaminated"].to_pylist()) == {True, False}
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)


def test_suffix_norm_pruning_preserves_all_links(spark, tmp_path):
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.normal(size=(40, 32)), 15, axis=0)
    vectors = (centroids + rng.normal(0, 0.28, centroids.shape)).tolist()
    vectors += 2 * [
        None,
        [0.0] * 32,
        [None] * 32,
        [np.nan] * 32,
        [1.0, 2.0],
        vectors[0],
    ]
    columns = {
        "vec_id": np.arange(len(vectors)),
        "label": [n % 3 or None for n in range(len(vectors))],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = run_reference_sql(tmp_path, queries.EMBEDDING_DUPLICATE_CLASSES_SQL)
    assert set(expected["n_links"].to_pylist()) >= {0, 1, 2, 3}
    assert_same_rows(
        queries.embedding_duplicate_classes(spark, str(tmp_path)), expected
    )
