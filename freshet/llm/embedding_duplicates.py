"""Near-duplicate embeddings: all pairs within a label whose cosine similarity meets a threshold.

The search is exact. Vectors are rotated onto their principal axes and compared tile by tile,
leading dimensions first. The remaining dimensions contribute at most the product of their norms
(Cauchy-Schwarz), so a comparison is pruned as soon as it cannot reach the threshold.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs
from freshet.llm.batches import Batches
from freshet.llm.tiles import CELL_KEY, replicate_to_cells
from freshet.operators.components import connected_components, union_components
from freshet.operators.joins import salted_lookup_join
from freshet.session import materialize

# Longer vectors are not rotated, which caps the broadcast at 32 MB without affecting results.
MAX_ROTATED_DIMENSIONS = 2048

# Maximum values per tile, 16 MB in double precision.
MAX_TILE_VALUES = 1 << 21

_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 128, 2048
_STEPS = 4
# Tolerance on the pruning bound, well above the rounding error of a rotation.
_EPSILON = 1e-9

_VALID_EMBEDDING_FILTER = """label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)"""


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int | None = None
) -> DataFrame:
    """Cluster near-duplicate ``embedding`` values per ``label``, returning a row per ``vec_id``.

    ``n_links`` counts the other vectors with the same label and dimension and a cosine similarity
    of at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that vector is marked ``kept``. Identical vectors are compared once. The cost is quadratic in a
    label's distinct vectors and is distributed evenly, with two tiles of about ``tile_rows`` per
    task. By default tiles grow with the square root of the input size, up to a cap, since larger
    tiles are replicated less in the shuffle.

    Vectors have no links if they have a null label, are null, empty or zero, or contain a null or
    non-finite value. Rows are deduplicated and null ids are dropped. An id with several vectors
    gets one row with their link counts summed.
    """
    digest = f"if({_VALID_EMBEDDING_FILTER}, unhex(sha2(to_json((label, embedding)), 256)), NULL) AS digest"
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding", digest
    )
    rows = materialize(rows.dropDuplicates(["vec_id", "digest"]))
    vectors = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", F.expr("concat(size(embedding), ' ', label)").alias("pool"))
        .agg(
            *exprs(
                "min(vec_id) AS node",
                "count(*) AS n_copies",
                "first(embedding) AS embedding",
            )
        )
    )
    axes = embeddings.sparkSession.sparkContext.broadcast(principal_axes(vectors))
    tile_rows = tile_rows or max(256, 4 * math.isqrt(vectors.count()))
    size = f"greatest(size(embedding), {MAX_TILE_VALUES // tile_rows}) AS size"
    cells = replicate_to_cells(
        vectors.selectExpr("*", size, "true AS probe"), "digest", MAX_TILE_VALUES
    )
    edges = materialize(
        cells.groupBy(*CELL_KEY).applyInArrow(
            lambda cell: _find_cell_edges(axes.value, threshold, cell),
            "digest BINARY, n_links BIGINT, a BIGINT, b BIGINT",
        )
    )
    degrees = edges.groupBy("digest").agg(*exprs("sum(n_links) AS n_links"))
    assignments = (
        vectors.join(degrees, "digest", "left")
        .join(connected_components(edges.select("a", "b")), "node", "left")
        .selectExpr(
            "digest",
            "n_copies - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, node) AS node",
        )
    )
    return (
        salted_lookup_join(
            rows.select("vec_id", "digest"), assignments, "digest", "vec_id"
        )
        .groupBy("vec_id")
        .agg(
            *exprs(
                "sum(nvl(n_links, 0)) AS n_links",
                "min(nvl(node, vec_id)) AS component_id",
            )
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns, by descending eigenvalue.

    Only vectors of the most common dimension are used. They are not centred, so the rotation
    preserves their dot products.
    """
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    [dim] = dim_counts.selectExpr("max_by(length, (count, length))").first()
    if not dim or dim > MAX_ROTATED_DIMENSIONS:
        return np.zeros((0, 0))
    moments = (
        vectors.filter(F.size("embedding") == dim)
        .select("embedding")
        .mapInArrow(_second_moments, "place BIGINT, moment DOUBLE")
        .groupBy("place")
        .agg(*exprs("sum(moment) AS moment"))
    )
    matrix = moments.toArrow().sort_by("place")["moment"].to_numpy().reshape(dim, dim)
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's row indices whose dot product with the other may reach ``threshold``."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    dot_products = np.zeros((len(left), len(right)))
    width = -(-left.shape[1] // _STEPS)
    while left.size:
        dot_products += left[:, :width] @ right[:, :width].T
        left, right = left[:, width:], right[:, width:]
        remainder_bound = np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
        is_candidate = dot_products + remainder_bound >= threshold - _EPSILON
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows, left = rows[row_mask], left[row_mask]
        columns = columns[column_mask]
        right = right[column_mask]
        dot_products = dot_products[row_mask][:, column_mask]
    return rows, columns


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _second_moments(batches: Batches) -> Batches:
    unit_batches = (_unit_vectors(batch["embedding"]) for batch in batches)
    moments = np.ravel(sum((vectors.T @ vectors for vectors in unit_batches), 0.0))
    yield pa.record_batch({"place": np.arange(len(moments)), "moment": moments})


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _find_cell_edges(axes: np.ndarray, threshold: float, cell: pa.Table) -> pa.Table:
    """Return each linked vector's degree in a cell and one edge to its local component root."""
    normalised = _unit_vectors(cell["embedding"].combine_chunks())
    rotated = normalised @ axes if len(axes) == normalised.shape[1] else normalised
    tile, node, n_copies = (
        cell[name].to_numpy() for name in ("tile", "node", "n_copies")
    )
    # Rows that are close on the first axis tend to prune the same columns.
    order = np.argsort(rotated[:, 0])
    left_tile, right_tile = (
        order[tile[order] == cell[name][0].as_py()] for name in CELL_KEY[1:]
    )

    n_links = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    for left, right in product(
        _split_into_chunks(left_tile, _ROWS_AT_ONCE),
        _split_into_chunks(right_tile, _COLUMNS_AT_ONCE),
    ):
        rows, columns = find_candidate_rows(rotated[left], rotated[right], threshold)
        rows, columns = left[rows], right[columns]
        row_idx, column_idx = np.nonzero(
            normalised[rows] @ normalised[columns].T >= threshold
        )
        a, b = rows[row_idx], columns[column_idx]
        is_unique_pair = (tile[a] != tile[b]) | (a < b)
        a, b = a[is_unique_pair], b[is_unique_pair]
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        roots = union_components(roots, a, b)
    edges = pa.table(
        {"digest": cell["digest"], "n_links": n_links, "a": node, "b": node[roots]}
    )
    return edges.filter(n_links > 0)
