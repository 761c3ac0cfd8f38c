"""Locate stations and map each one to the river reach that provides its forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions import exprs, geo
from freshet.functions.units import nan_to_null
from freshet.operators import spatial
from freshet.operators.joins import fan_out_to_stations, salted_lookup_join
from freshet.session import materialize

SURFACE_WATER = "SW"
MAX_SNAP_KM = 10.0
MAX_DONOR_KM = 50.0
SITE_LINK_KM = 0.5

# The catalogue has one row per measured series. A station's position comes from its first row.
_FIRST_SERIES_AGGS = [
    "min(src_order) AS src_order",
    f"{nan_to_null('min_by(latitude, src_order)')} AS latitude",
    f"{nan_to_null('min_by(longitude, src_order)')} AS longitude",
    "count(src_order) AS n_series",
]


def _select_catalogue_series(catalogue: DataFrame, category: str) -> DataFrame:
    series = catalogue.filter(F.col("category") == category).filter(
        "station_id IS NOT NULL"
    )
    return series.selectExpr("station_id", "src_order", "latitude", "longitude")


def get_station_positions(
    catalogue: DataFrame,
    requested: DataFrame | None = None,
    category: str = SURFACE_WATER,
) -> DataFrame:
    """Return each station's position from its first catalogue row in ``category``, valid or not."""
    positions = (
        _select_catalogue_series(catalogue, category)
        .groupBy("station_id")
        .agg(*exprs(*_FIRST_SERIES_AGGS))
    )
    if requested is None:
        return positions
    return positions.join(requested.select("station_id").distinct(), "station_id")


def snap_to_reaches(
    positions: DataFrame, reaches: DataFrame, max_km: float = MAX_SNAP_KM
) -> DataFrame:
    """Add each position's nearest ``reach_id`` and ``distance_km``, or null if none is in range."""
    return spatial.find_nearest(positions, "station_id", reaches, "reach_id", max_km)


def resolve_stations(
    requested: DataFrame,
    registry: DataFrame,
    catalogue: DataFrame,
    reaches: DataFrame,
    max_km: float = MAX_SNAP_KM,
) -> DataFrame:
    """Resolve each requested station to a ``reach_id`` and ``source``, or a failure ``reason``.

    The three station tables are merged by id in a single aggregation. The registry takes
    precedence, so only unregistered stations are snapped to the river network. If all stations are
    registered, neither the catalogue nor the network is read.
    """
    if requested.join(registry, "station_id", "left_anti").isEmpty():
        catalogue = catalogue.limit(0)
        reaches = reaches.limit(0)
    merged_stations = (
        requested.selectExpr("station_id", "true AS requested")
        .unionByName(registry, allowMissingColumns=True)
        .unionByName(
            _select_catalogue_series(catalogue, SURFACE_WATER), allowMissingColumns=True
        )
        .groupBy("station_id")
        .agg(
            *exprs(
                "any(requested) AS requested",
                "min(reach_id) AS listed_id",
                *_FIRST_SERIES_AGGS,
            )
        )
        .filter("requested")
        .selectExpr(
            "station_id",
            "listed_id",
            "n_series",
            "if(listed_id IS NULL, latitude, NULL) AS latitude",
            "longitude",
        )
    )
    return snap_to_reaches(merged_stations, reaches, max_km).selectExpr(
        "station_id",
        "coalesce(listed_id, reach_id) AS reach_id",
        """CASE WHEN listed_id IS NOT NULL THEN 'registry'
                WHEN reach_id IS NOT NULL THEN 'coordinates' END AS source""",
        """CASE WHEN coalesce(listed_id, reach_id) IS NOT NULL THEN NULL
                WHEN n_series > 0 THEN 'no_reach' ELSE 'no_location' END AS reason""",
    )


def filter_resolved(stations: DataFrame) -> DataFrame:
    """Keep only the stations that were resolved to a reach."""
    return stations.filter("reach_id IS NOT NULL").drop("reason")


def audit_registry(
    registry: DataFrame,
    catalogue: DataFrame,
    reaches: DataFrame,
    max_km: float = MAX_SNAP_KM,
) -> DataFrame:
    """Compare each station's registered reach with the reach nearest to its coordinates."""
    position = f"if({geo.VALID_POSITION}, struct(latitude, longitude), NULL)"
    snapped = snap_to_reaches(
        get_station_positions(catalogue, registry), reaches, max_km
    ).selectExpr("station_id", "reach_id AS nearest_reach_id", f"{position} AS station")
    reach_positions = reaches.selectExpr("reach_id", f"{position} AS reach")
    entries = registry.join(snapped, "station_id", "left")
    return fan_out_to_stations(
        reach_positions, registry, entries, keep_unmatched=True
    ).selectExpr(
        "station_id",
        "reach_id",
        "nearest_reach_id",
        f"{geo.distance_km('station', 'reach')} AS distance_km",
        """CASE WHEN reach IS NULL THEN 'unknown_reach'
                WHEN station IS NULL THEN 'no_location'
                WHEN nearest_reach_id = reach_id THEN 'agrees' ELSE 'differs' END AS status""",
    )


def find_nearest_donors(
    stations: DataFrame,
    curves: DataFrame,
    catalogue: DataFrame,
    max_km: float = MAX_DONOR_KM,
) -> DataFrame:
    """For each station without a bias curve, find the nearest station that has one."""
    month_counts = curves.groupBy("station_id").agg(*exprs("count(*) AS donor_months"))
    network = materialize(
        stations.join(month_counts, "station_id", "left")
        .join(get_station_positions(catalogue), "station_id", "left")
        .select("station_id", "reach_id", "donor_months", "latitude", "longitude")
    )
    receivers = network.filter("donor_months IS NULL").drop("donor_months")
    donors = network.filter("donor_months IS NOT NULL").withColumnsRenamed(
        {"station_id": "donor_id", "reach_id": "donor_reach_id"}
    )
    matches = materialize(
        spatial.find_nearest(receivers, "station_id", donors, "donor_id", max_km)
    )
    return salted_lookup_join(matches, donors, "donor_id", "station_id").selectExpr(
        "station_id",
        "donor_id",
        "distance_km",
        "donor_months",
        "reach_id = donor_reach_id AS same_reach",
    )


def group_stations_into_sites(
    catalogue: DataFrame, link_km: float = SITE_LINK_KM
) -> DataFrame:
    """Group stations into sites by single-linkage clustering. A site takes its lowest station id."""
    components = materialize(
        spatial.find_connected_components(
            get_station_positions(catalogue), "station_id", link_km
        )
    )
    sites = components.groupBy("component").agg(
        *exprs("min(station_id) AS site_id", "count(*) AS site_size")
    )
    return salted_lookup_join(components, sites, "component", "station_id").drop(
        "component"
    )
