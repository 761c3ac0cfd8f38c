"""Flow regimes: k-means clustering of each reach's seasonal profile of simulated flow.

MLlib seeds its centroids per partition, so its clusters change with the file layout. Here the
initialisation depends only on the data. Each iteration is one aggregation that returns k rows.
"""

from pyspark.sql import DataFrame, SparkSession

from freshet.functions import arrays, exprs
from freshet.functions.units import clip_negative, is_finite
from freshet.operators.bias import CAL_MONTH
from freshet.operators.series import collect_sorted_samples
from freshet.session import materialize
from freshet.sources.store import StoredTable

Centroids = list[list[float]]

_MONTHS = 12
_MAX_ITERATIONS = 300

# K-means has converged once at most this fraction of the reaches would be reassigned.
_CONVERGENCE_FRACTION = 0.005


def seasonal_profiles(simulation: DataFrame) -> DataFrame:
    """Return monthly mean flows normalised to sum to 1, for reaches with 12 months and any flow."""
    flow = clip_negative("sim_cms")
    monthly_samples = collect_sorted_samples(
        simulation.selectExpr("*", CAL_MONTH), ["reach_id", "cal_month"], flow, "days"
    )
    by_month = (
        f"sort_array(collect_list(struct(cal_month, {arrays.mean('days')} AS flow)))"
    )
    return (
        monthly_samples.groupBy("reach_id")
        .agg(*exprs(f"{by_month}.flow AS means"))
        .selectExpr("*", f"{arrays.total('means')} AS yearly")
        .filter(f"size(means) = {_MONTHS} AND yearly > 0 AND {is_finite('yearly')}")
        .selectExpr("reach_id", "transform(means, v -> v / yearly) AS profile")
    )


def centroids_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores each regime's centroid."""
    return StoredTable(spark, path, "regime INT, centre ARRAY<DOUBLE>")


def cluster_regimes(
    simulation: DataFrame, centroids_path: str, k: int = 4
) -> DataFrame:
    """Store the centroids and return each reach's ``regime`` and ``distance`` to its centroid."""
    profiles = materialize(seasonal_profiles(simulation))
    assignment_centroids, means = _run_kmeans(
        profiles, _init_centroids(profiles, [], k)
    )
    spark = profiles.sparkSession
    centroids_table(spark, centroids_path).replace(
        spark.sql(f"SELECT posexplode({_centroids_literal(means)}) AS (regime, centre)")
    )
    return profiles.selectExpr(
        "*", f"{_nearest_centroid(assignment_centroids)} AS regime"
    ).selectExpr("*", f"sqrt({_squared_distances(means)}[regime]) AS distance")


def _centroids_literal(centroids: Centroids) -> str:
    rows = (
        f"array({', '.join(f'{value}D' for value in centroid)})"
        for centroid in centroids
    )
    return f"CAST(array({', '.join(rows)}) AS ARRAY<ARRAY<DOUBLE>>)"


def _squared_distances(centroids: Centroids) -> str:
    sum_of_squares = arrays.total("zip_with(profile, centre, (a, b) -> a - b)", "v * v")
    return f"transform({_centroids_literal(centroids)}, centre -> {sum_of_squares})"


def _nearest_centroid(centroids: Centroids) -> str:
    return f"array_min(transform({_squared_distances(centroids)}, (d, i) -> struct(d, i))).i"


def _init_centroids(profiles: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Add centroids with k-means++ until there are k or no distinct profiles remain.

    Sampling uses a hash of the reach id instead of a random number, so it is deterministic.
    """
    centroids = list(centroids)
    exponential_draw = "-ln((hash(reach_id) + 2147483648.5D) / 4294967296D)"
    while len(centroids) < k:
        min_sq_distance = (
            f"array_min({_squared_distances(centroids)})" if centroids else "1D"
        )
        (profile,) = (
            profiles.selectExpr("*", f"{min_sq_distance} AS gap")
            .selectExpr(
                f"max_by(profile, struct(gap / {exponential_draw}, reach_id)) FILTER (WHERE gap > 0)"
            )
            .first()
        )
        if profile is None:
            break
        centroids.append(profile)
    return centroids


def _run_kmeans(
    profiles: DataFrame, centroids: Centroids
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm and return the assignment centroids and the resulting cluster means."""
    # Decimal sums are exact, so the means do not depend on row order.
    sums = ", ".join(
        f"double(sum(CAST(profile[{i}] AS DECIMAL(18, 17))))" for i in range(_MONTHS)
    )
    previous = None
    for _ in range(_MAX_ITERATIONS):
        # Ignore gains within rounding error, or near-identical profiles could oscillate forever.
        reassigned = (
            f"gaps[{_nearest_centroid(previous)}] > array_min(gaps) + 1e-28"
            if previous
            else "true"
        )
        clusters = (
            profiles.selectExpr("*", f"{_squared_distances(centroids)} AS gaps")
            .selectExpr("*", "array_position(gaps, array_min(gaps)) AS regime")
            .groupBy("regime")
            .agg(
                *exprs(
                    "count(*) AS n",
                    f"count_if({reassigned}) AS moved",
                    f"array({sums}) AS sums",
                )
            )
            .collect()
        )
        if sum(row.moved for row in clusters) <= _CONVERGENCE_FRACTION * sum(
            row.n for row in clusters
        ):
            return previous or [], centroids
        means = [[total / row.n for total in row.sums] for row in sorted(clusters)]
        if len(means) == len(centroids):
            previous, centroids = centroids, means
        else:
            previous = None
            centroids = _init_centroids(profiles, means, len(centroids))
    raise RuntimeError(
        f"the flow regimes did not settle in {_MAX_ITERATIONS} iterations"
    )
