"""Queries about stations, their positions and their reaches."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import stations
from freshet.plans.inputs import Inputs
from freshet.queries.sql import HAS_VALID_COORDINATES, great_circle_km, with_ctes

POSITIONS_SQL = """
SELECT station_id, src_order, latitude, longitude,
       count(*) OVER (PARTITION BY station_id) AS n_series
FROM station_meta WHERE category = 'SW' AND station_id IS NOT NULL
QUALIFY src_order = min(src_order) OVER (PARTITION BY station_id)"""

VALID_POSITIONS_SQL = f"SELECT * FROM ({POSITIONS_SQL}) WHERE {HAS_VALID_COORDINATES}"
VALID_REACHES_SQL = f"SELECT * FROM reaches WHERE {HAS_VALID_COORDINATES}"


def nearest_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Match each surface-water station in the catalogue to its nearest reach within 10 km."""
    inputs = Inputs(spark, folder)
    positions = stations.get_station_positions(inputs["catalogue"])
    snapped = stations.snap_to_reaches(positions, inputs["reaches"])
    return snapped.select("station_id", "reach_id", "distance_km")


NEAREST_REACH_SQL = with_ctes(
    "SELECT station_id, reach_id, distance_km FROM positions LEFT JOIN best USING (station_id)",
    positions=POSITIONS_SQL,
    best=f"""
        SELECT station_id, reach_id, {great_circle_km("p", "r")} AS distance_km
        FROM ({VALID_POSITIONS_SQL}) p
        JOIN ({VALID_REACHES_SQL}) r ON r.latitude BETWEEN p.latitude - 0.1 AND p.latitude + 0.1
        WHERE distance_km <= 10
        QUALIFY row_number() OVER (
            PARTITION BY station_id ORDER BY round(distance_km, 9), reach_id) = 1""",
)


def resolve_station_reaches(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each requested station's reach from the registry, falling back to its coordinates."""
    return Inputs(spark, folder).stations


RESOLVE_STATION_REACHES_SQL = f"""
SELECT station_id, coalesce(g.reach_id, n.reach_id) AS reach_id,
       CASE WHEN g.reach_id IS NULL THEN 'coordinates' ELSE 'registry' END AS source
FROM (SELECT DISTINCT station_id FROM requested_stations)
LEFT JOIN station_registry g USING (station_id)
LEFT JOIN ({NEAREST_REACH_SQL}) n USING (station_id)
WHERE coalesce(g.reach_id, n.reach_id) IS NOT NULL"""


def unplaced_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return unmatched requested stations: not in the catalogue, or too far from any reach."""
    return (
        Inputs(spark, folder)
        .placed.filter("reach_id IS NULL")
        .select("station_id", "reason")
    )


UNPLACED_STATIONS_SQL = f"""
SELECT DISTINCT station_id,
       CASE WHEN src_order IS NULL THEN 'no_location' ELSE 'no_reach' END AS reason
FROM requested_stations LEFT JOIN ({POSITIONS_SQL}) USING (station_id)
WHERE station_id NOT IN (SELECT station_id FROM ({RESOLVE_STATION_REACHES_SQL}))"""


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each registry entry against the station's coordinates and the river network."""
    inputs = Inputs(spark, folder)
    return stations.audit_registry(
        inputs["registry"], inputs["catalogue"], inputs["reaches"]
    )


REGISTRY_AUDIT_SQL = f"""
SELECT g.station_id, g.reach_id, n.reach_id AS nearest_reach_id,
       CASE WHEN p.station_id IS NOT NULL AND r.reach_id IS NOT NULL
            THEN {great_circle_km("p", "r")} END AS distance_km,
       CASE WHEN r.reach_id IS NULL THEN 'unknown_reach'
            WHEN p.station_id IS NULL THEN 'no_location'
            WHEN n.reach_id = g.reach_id THEN 'agrees' ELSE 'differs' END AS status
FROM station_registry g
LEFT JOIN ({VALID_POSITIONS_SQL}) p ON p.station_id = g.station_id
LEFT JOIN ({VALID_REACHES_SQL}) r ON r.reach_id = g.reach_id
LEFT JOIN ({NEAREST_REACH_SQL}) n ON n.station_id = g.station_id"""


def station_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group catalogue stations into sites: connected components with edges of at most 500 m."""
    return stations.group_stations_into_sites(Inputs(spark, folder)["catalogue"])


STATION_SITE_GROUPS_SQL = f"""
WITH RECURSIVE points AS ({VALID_POSITIONS_SQL}),
links AS MATERIALIZED (
    SELECT a.station_id AS a, b.station_id AS b
    FROM points a JOIN points b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE {great_circle_km("a", "b")} <= 0.5),
reached(station_id, other) AS (
    SELECT station_id, station_id FROM points
    UNION
    SELECT station_id, b FROM reached JOIN links ON a = other)
SELECT station_id, min(other) AS site_id, count(*) AS site_size FROM reached GROUP BY station_id"""
