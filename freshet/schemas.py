"""Keys, column groups and schema definitions.

A *reach* is a river segment, a *station* is a named site on a reach, and a *forecast* is the model
run for one reach and issue date. Timestamps are timezone-naive UTC. ``cms`` is m3/s and ``cmd`` is
m3/d.
"""

FORECAST_KEY = ["reach_id", "issue_date"]
STEP_KEY = [*FORECAST_KEY, "ts"]
DAY_KEY = [*FORECAST_KEY, "flow_date"]
STATION_FORECAST_KEY = ["station_id", "issue_date"]
STATION_DAY_KEY = [*STATION_FORECAST_KEY, "flow_date"]

# An ensemble has 51 standard members, followed by one high-resolution run.
N_MEMBERS = 51
HIGH_RES_MEMBER = 52

MEMBER_COLUMNS = [f"ensemble_{member:02d}" for member in range(1, N_MEMBERS + 1)]
STATISTICS = ["flow_max", "flow_p75", "flow_avg", "flow_p25", "flow_min"]
RAW_STATISTICS = [*STATISTICS, "high_res"]


def double_columns_ddl(names: list[str]) -> str:
    """Build a DDL schema string with one DOUBLE column per name."""
    return ", ".join(f"{name} DOUBLE" for name in names)


REQUESTED = "station_id STRING"
REGISTRY = "station_id STRING, reach_id BIGINT"
CATALOGUE = (
    "src_order BIGINT, station_id STRING, category STRING, latitude DOUBLE, longitude DOUBLE, "
    "data_type STRING, remarks STRING"
)
REACHES = "reach_id BIGINT, latitude DOUBLE, longitude DOUBLE"
ENSEMBLES = (
    "reach_id BIGINT, issue_date DATE, ts TIMESTAMP_NTZ, flows ARRAY<DOUBLE>, "
    "loaded_at TIMESTAMP_NTZ"
)
STATS = (
    f"reach_id BIGINT, issue_date DATE, ts TIMESTAMP_NTZ, {double_columns_ddl(RAW_STATISTICS)}, "
    "loaded_at TIMESTAMP_NTZ"
)
OBSERVED = "file_name STRING, flow_date DATE, flow_cmd DOUBLE, loaded_at TIMESTAMP_NTZ"
SIMULATED = "reach_id BIGINT, flow_date DATE, flow_cms DOUBLE, loaded_at TIMESTAMP_NTZ"
NETWORK = "station_id STRING, flow_date DATE, flow_cms DOUBLE, loaded_at TIMESTAMP_NTZ"
TRAITS = (
    "station_id STRING, structure STRING, drainage_km2 DOUBLE, reach_drainage_km2 DOUBLE, "
    "storage_share DOUBLE, irrigated_share DOUBLE, elevation_m DOUBLE, held_out BOOLEAN"
)
LANDING = (
    "file_id BIGINT, reach_id BIGINT, issue_date DATE, product STRING, body STRING, "
    "loaded_at TIMESTAMP_NTZ"
)
FILES = "file_path STRING, body STRING"

BOUNDARY = (
    f"station_id STRING, issue_date DATE, flow_date DATE, {double_columns_ddl(MEMBER_COLUMNS + STATISTICS)}, "
    "bias_corrected BOOLEAN, further_members ARRAY<DOUBLE>"
)
REJECTS = "station_id STRING, issue_date DATE, reach_id BIGINT, reason STRING"
