"""Match stations to history files and join their observations with simulated flows."""

from pyspark.sql import DataFrame

from freshet.functions import exprs
from freshet.functions.names import HISTORY_SUFFIX
from freshet.functions.units import all_present, to_cms
from freshet.operators.series import get_latest_rows

_IS_HISTORY_FILE = f"endswith(file_name, '{HISTORY_SUFFIX}')"

# Every prefix of a history file's name that could match a station id.
_FILE_NAME_PREFIXES = (
    f"explode(transform(sequence(0, length(file_name) - {len(HISTORY_SUFFIX)}), "
    "n -> substr(file_name, 1, n))) AS beginning"
)


def get_valid_readings(observed: DataFrame) -> DataFrame:
    """Return the latest load per file and day if it has a value. Never fall back to older loads."""
    latest = get_latest_rows(observed, ["file_name", "flow_date"], "flow_cmd")
    return latest.filter(all_present("flow_cmd"))


def get_valid_simulation(simulated: DataFrame) -> DataFrame:
    """Return the latest flow per reach and day as ``sim_cms``, dropping missing values."""
    latest = get_latest_rows(simulated, ["reach_id", "flow_date"], "flow_cms")
    return latest.filter(all_present("flow_cms")).withColumnRenamed(
        "flow_cms", "sim_cms"
    )


def match_history_files(stations: DataFrame, observed: DataFrame) -> DataFrame:
    """Add ``n_files`` named ``{station_id}*FLOW_cmd.csv``, and the smallest as ``file_name``.

    Instead of testing every id against every name, each name offers all of its beginnings as join
    keys. They are aggregated first, so a beginning that all names share is still a single row.
    """
    files_by_prefix = (
        observed.filter(_IS_HISTORY_FILE)
        .select("file_name")
        .distinct()
        .selectExpr("file_name", _FILE_NAME_PREFIXES)
        .groupBy(*exprs("beginning AS station_id"))
        .agg(*exprs("min(file_name) AS file_name", "count(*) AS n_files"))
    )
    return stations.join(files_by_prefix, "station_id", "left").fillna({"n_files": 0})


def find_file_conflicts(gauges: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Find stations whose matched file more likely belongs to another station, ``owner_id``.

    The owner is the known station id with the longest prefix match on the file name.
    """
    file_prefixes = gauges.filter("file_name IS NOT NULL").selectExpr(
        "*", _FILE_NAME_PREFIXES
    )
    candidate_owners = known_ids.selectExpr("station_id AS beginning").distinct()
    return (
        file_prefixes.filter("length(beginning) > length(station_id)")
        .join(candidate_owners, "beginning")
        .groupBy("station_id", "file_name", "n_files")
        .agg(*exprs("max(beginning) AS owner_id"))
    )


def get_station_observations(
    gauges: DataFrame, observed: DataFrame, match_first: bool = False
) -> DataFrame:
    """Return the valid readings from each station's matched file as ``obs_cmd`` and ``obs_cms``.

    Set ``match_first`` when ``gauges`` is broadcast, to drop unmatched files before the shuffle.
    Otherwise, loads are deduplicated before the join.
    """
    observed = observed.filter(_IS_HISTORY_FILE)
    keys = ["station_id", "flow_date", "reach_id", "file_name"]
    if match_first:
        readings = get_latest_rows(observed.join(gauges, "file_name"), keys, "flow_cmd")
        readings = readings.filter(all_present("flow_cmd"))
    else:
        readings = get_valid_readings(observed).join(gauges, "file_name")
    return readings.selectExpr(
        *keys, "flow_cmd AS obs_cmd", f"{to_cms('flow_cmd')} AS obs_cms"
    )


def build_station_history(observations: DataFrame, simulation: DataFrame) -> DataFrame:
    """Left join daily observations with the ``sim_cms`` of each station's reach."""
    return observations.join(
        simulation.hint("merge"), ["reach_id", "flow_date"], "left"
    ).select("station_id", "flow_date", "reach_id", "obs_cms", "sim_cms")
