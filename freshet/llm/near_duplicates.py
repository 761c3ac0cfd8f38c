"""Near-duplicate text clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first. Texts that share an LSH band are candidate pairs, a pair becomes
an edge if its weighted Jaccard similarity meets the threshold, and clusters are the connected
components. Texts already known to be in the same component are never compared, which keeps the cost
linear for very large groups of near duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs
from freshet.llm.batches import (
    CLEAN_TEXT_SQL,
    from_binary,
    select_id_and_text,
    lengths_to_offsets,
    concat_ranges,
)
from freshet.llm.shingle_weights import (
    ROUNDING,
    CorpusSize,
    SimilarityConfig,
    build_weighted_vectors,
)
from freshet.llm.tiles import CELL_KEY, replicate_to_cells
from freshet.operators.components import connected_components
from freshet.operators.joins import MAX_SALTED_KEYS, can_broadcast, salted_lookup_join
from freshet.session import materialize

# Per-task working set: bytes per block of texts and shingles per tile.
BLOCK_BYTES = 1 << 22
TILE_SHINGLES = 1 << 17
# In buckets larger than this, texts are initially compared only with the pivot (most typical text).
CROWDED_BUCKET = 32

_DIGEST = f"unhex(sha2({CLEAN_TEXT_SQL}, 256))"
_SURPLUS_BYTES = "(n_copies - 1) * (n_bytes + 64L)"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``kept`` (the two are equal).

    Null and empty texts are duplicates of each other, and texts without words only match exactly.
    Document frequencies count exact duplicates once. Duplicate rows produce one row, an id with
    multiple texts produces one row per text, and rows with a null id are dropped.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, deduplicated and with all columns."""
    duplicates = materialize(
        _assign_clusters(docs, similarity)
        .filter("doc_id <> class_id OR n_rows > 1")
        .selectExpr("doc_id", "digest", "doc_id = class_id AS kept")
    )
    n_duplicates, n_repeated = duplicates.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()
    if can_broadcast(n_duplicates):
        duplicates = F.broadcast(duplicates)
    join_keys = ["doc_id", "digest"]
    rows = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{_DIGEST} AS digest", "struct(*) AS row"
    )
    deduped = rows.join(duplicates, join_keys, "left_anti")
    if n_repeated:
        deduped = deduped.union(
            rows.join(duplicates.filter("kept"), join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``class_id`` and row count for each (``doc_id``, ``digest``) pair."""
    texts = select_id_and_text(docs, f"{_DIGEST} AS digest").filter(
        "doc_id IS NOT NULL"
    )
    documents = materialize(
        texts.groupBy("doc_id", "digest").agg(
            *exprs("count(*) AS n_rows", "max(octet_length(text)) AS n_bytes")
        )
    )
    digest_groups = materialize(
        documents.groupBy("digest").agg(
            *exprs(
                "min(doc_id) AS node",
                "sum(n_rows) AS n_copies",
                "max(n_bytes) AS n_bytes",
            )
        )
    )
    n_texts, n_bytes, duplicate_bytes = digest_groups.selectExpr(
        "count(*)", "nvl(sum(n_bytes), 0)", f"nvl(sum({_SURPLUS_BYTES}), 0)"
    ).first()
    hot_digests = digest_groups.filter(
        f"{_SURPLUS_BYTES} > {duplicate_bytes // MAX_SALTED_KEYS}"
    )
    n_blocks = max(
        n_bytes // BLOCK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    blocks = _deduplicate_texts(texts, hot_digests.select("digest", "node"), n_blocks)
    vectors = build_weighted_vectors(
        blocks, CorpusSize(n_texts, n_bytes, n_blocks), similarity
    )
    components = connected_components(
        _build_edges(materialize(vectors), similarity.threshold)
    )
    clusters = digest_groups.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS class_id"
    )
    return salted_lookup_join(documents, clusters, "digest", "doc_id")


def _deduplicate_texts(
    texts: DataFrame, hot_digests: DataFrame, n_blocks: int
) -> DataFrame:
    """Return each distinct text with its minimum id and a ``block`` derived from its digest.

    Groups in ``hot_digests`` are reduced before the shuffle, and the rest within their block. Each
    hot digest exceeds a fixed fraction of all duplicate bytes, which bounds the broadcast size.
    """
    return (
        texts.join(F.broadcast(hot_digests), "digest", "left")
        .filter("node IS NULL OR node = doc_id")
        .withColumn("block", F.expr(f"pmod(xxhash64(digest), {n_blocks})"))
        .repartition("block")
        .groupBy("block", "digest")
        .agg(*exprs("min(doc_id) AS doc_id", "first(text) AS text"))
        .drop("digest")
    )


def _build_edges(vectors: DataFrame, threshold: float) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all verified candidate pairs."""
    banded = vectors.selectExpr("doc_id", "size", "rarity", "explode(bands) AS bucket")
    buckets = banded.groupBy("bucket").agg(
        *exprs("min_by(doc_id, (rarity, doc_id)) AS pivot", "count(*) AS n_texts")
    )
    members = salted_lookup_join(
        banded, buckets.filter("n_texts > 1"), "bucket", "doc_id"
    )
    members = materialize(members.filter("pivot IS NOT NULL").drop("rarity"))
    # Merge buckets that share a pivot into one pool to avoid shuffling a text once per band.
    pools = members.groupBy(F.col("pivot").alias("pool"), "doc_id", "size").agg(
        *exprs(f"any(n_texts <= {CROWDED_BUCKET} OR doc_id = pivot) AS probe")
    )
    edges = _verify_candidates(
        pools.withColumn("component", F.col("doc_id")), vectors, threshold
    )
    large_buckets = members.filter(f"n_texts > {CROWDED_BUCKET}")
    if large_buckets.isEmpty():
        return edges
    components = connected_components(edges)
    remaining_edges = _verify_candidates(
        _build_unresolved_pools(large_buckets, components), vectors, threshold
    )
    return components.toDF("a", "b").union(remaining_edges)


def _build_unresolved_pools(
    large_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Build pools to compare texts outside a bucket's largest component with the whole bucket."""
    members = large_buckets.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = members.selectExpr(
        "bucket", "doc_id", "size", "nvl(component, doc_id) AS component"
    )
    largest_components = (
        members.groupBy("bucket", "component")
        .agg(*exprs("count(*) AS n_texts"))
        .groupBy("bucket")
        .agg(
            *exprs(
                "max_by(component, (n_texts, component)) AS pool",
                "count(*) AS n_components",
            )
        )
        .filter("n_components > 1")
    )
    return (
        salted_lookup_join(members, largest_components, "bucket", "doc_id")
        .filter("pool IS NOT NULL")
        .selectExpr("pool", "doc_id", "size", "component <> pool AS probe", "component")
        .distinct()
    )


def _verify_candidates(
    pools: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between ``component`` ids of matching texts, at most one per text and cell."""
    cells = replicate_to_cells(materialize(pools), "doc_id", TILE_SHINGLES)
    cell_vectors = cells.join(vectors.drop("rarity", "size").hint("merge"), "doc_id")
    edges = cell_vectors.groupBy(*CELL_KEY).applyInArrow(
        lambda cell: _find_cell_edges(threshold - ROUNDING, cell), "a BIGINT, b BIGINT"
    )
    return materialize(edges)


def _find_cell_edges(threshold: float, cell: pa.Table) -> pa.Table:
    shingles, offsets = from_binary(cell["shingles"].combine_chunks(), np.uint64)
    weights = from_binary(cell["weights"].combine_chunks(), np.float32)[0].astype(float)
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    tile = cell["tile"].to_numpy()
    component = cell["component"].to_numpy().copy()
    sizes = np.diff(offsets)
    totals = np.add.reduceat(weights, offsets[:-1])
    unique_shingles, shingle_idx = np.unique(shingles, return_inverse=True)

    row_weights = np.zeros(len(unique_shingles))
    is_pending = tile == cell["second_tile"][0].as_py()
    edges = []
    for row in np.flatnonzero(tile == cell["first_tile"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (component != component[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(*offsets[row : row + 2])
        candidate_ranges = concat_ranges(offsets[candidates], sizes[candidates])
        row_weights[shingle_idx[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            row_weights[shingle_idx[candidate_ranges]], weights[candidate_ranges]
        )
        row_weights[shingle_idx[row_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[candidates])[:-1]
        )
        is_match = intersection >= threshold * (
            totals[row] + totals[candidates] - intersection
        )
        matched_components = np.unique(component[candidates[is_match]])
        edges += [(component[row], other) for other in matched_components]
        component[np.isin(component, matched_components)] = component[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
