"""File, folder and CSV column naming conventions used by the provider and the water model."""

from freshet.functions import text
from freshet.schemas import N_MEMBERS, STATISTICS

# Fixed parts of file and folder names.
HISTORY_SUFFIX = "FLOW_cmd.csv"
BOUNDARY_INFIX = "_FLOW_cmd_"
DEFAULT_FILE_TAG = "forecast"
ARCHIVE_FOLDER_PREFIX = "forecasted_boundary_"

# CSV column names: time columns, unit suffixes and the header for each statistic.
TIME_HEADER = "datetime"
DATE_HEADER = "date"
PER_SECOND = "_m^3/s"
PER_DAY = "_m^3/d"
STATISTIC_HEADERS = {
    "flow_max": "flow_max",
    "flow_p75": "flow_75%",
    "flow_avg": "flow_avg",
    "flow_p25": "flow_25%",
    "flow_min": "flow_min",
    "high_res": "high_res",
}

DAILY_MEMBER_HEADERS = [
    f"ensemble_{member:02d}{PER_DAY}" for member in range(1, N_MEMBERS + 1)
]
DAILY_STATISTIC_HEADERS = [STATISTIC_HEADERS[name] + PER_DAY for name in STATISTICS]

# Keeps the full file name within the 255-byte file system limit.
MAX_ID_BYTES = 200


def member_header(member: str, unit: str) -> str:
    """Build the CSV column name for a member number."""
    return f"concat('ensemble_', if({member} < 10, '0', ''), {member}, '{unit}')"


def _tagged_infix(tag: str) -> str:
    if not tag.isalnum():
        raise ValueError(f"a file tag must be letters and digits, not {tag!r}")
    return f"{BOUNDARY_INFIX}{tag}_"


def is_filename_safe(station_id: str) -> str:
    """Check whether an id is safe in a file name: no slash or NUL, and within ``MAX_ID_BYTES``."""
    return rf"({station_id} NOT RLIKE r'[/\x00]' AND octet_length({station_id}) <= {MAX_ID_BYTES})"


def boundary_file_name(
    station_id: str, issue_date: str, tag: str = DEFAULT_FILE_TAG
) -> str:
    """Build ``{station_id}_FLOW_cmd_{tag}_{yyyyMMdd}.csv`` without escaping the id."""
    date_str = f"replace(string({issue_date}), '-', '')"
    return f"concat({station_id}, '{_tagged_infix(tag)}', {date_str}, '.csv')"


def archive_folder(issue_date: str) -> str:
    """Build the archive folder name for an issue date: ``forecasted_boundary_{MM_yyyy}``."""
    return (
        f"format_string('{ARCHIVE_FOLDER_PREFIX}%02d_%04d', "
        f"month({issue_date}), year({issue_date}))"
    )


def parse_archive_path(file_path: str, tag: str = DEFAULT_FILE_TAG) -> list[str]:
    """Extract the ``folder``, ``station_id`` and ``issue_date`` columns from an archive path.

    ``issue_date`` is null if the path does not match the boundary file pattern.
    """
    pattern = rf"r'(?s)^(.+)/([^/]*){_tagged_infix(tag)}(\d{{4}})(\d\d)(\d\d)\.csv\z'"
    folder, station_id, *date_parts = (
        f"regexp_extract({file_path}, {pattern}, {group})" for group in range(1, 6)
    )
    issue_date = text.day(f"concat_ws('-', {', '.join(date_parts)})")
    return [
        f"{folder} AS folder",
        f"{station_id} AS station_id",
        f"{issue_date} AS issue_date",
    ]
