"""Synthetic input tables for the tests, with deliberately corrupted rows and files.

The data satisfies only the library's input contract: keys are not null, and rows with the same key
and load time are exact duplicates. Everything else exercises the edge cases the types allow.
"""

import datetime as dt
import random

from freshet.functions import names
from tests.tables import DAY, NAN, at

STATIONS = [
    "A1",
    "A1B",
    "A1 ",
    " a1",
    "B.2+3 X_K",
    "Ø_É",
    "𝒜1",
    "ﬁ",
    "50%2B",
    "x'y\"z,w\\",
    "[q]*{1}?",
    "#1:2",
    "N_FLOW_cmd_forecast_20240101",
    "_low",
    ".dot",
]
REACHES = [1, 2, 3, -4]

# Covers a month boundary with a leap day, and the start of daylight saving time in New York.
ISSUE_DATES = [
    dt.date(2024, 2, 27),
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 1),
    dt.date(2024, 3, 9),
]
LEAD_HOURS = [-6, -3, 0, 1, 3, 12.5, 23.999999, 24, 26, 26.5, 48, 51, 144, 147, 150]
COORDINATES = [
    (3, -43),
    (0, 180),
    (0, -179.999),
    (89.999, 10),
    (90, -120),
    (78.2, 15.6),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, with rows in random order."""
    rng = random.Random(seed)
    rows_by_table = {
        "requested": [
            (station,) for station in [*STATIONS, *STATIONS[:3], "UNKNOWN", "a1"]
        ],
        "registry": [
            (station, rng.choice(REACHES)) for station in STATIONS[::2] + ["SPARE"]
        ]
        + [("A1B", 99), (" a1", 1)],
        "catalogue": _generate_catalogue_rows(rng),
        "reaches": [(reach, *coords) for reach, coords in zip(REACHES, COORDINATES)]
        + [
            (5, *COORDINATES[0]),
            (6, None, 1.0),
            (7, NAN, 1.0),
            (8, 91.0, 0.0),
            (9, *COORDINATES[5]),
        ],
        "ensembles": _generate_forecast_rows(rng, _generate_member_flows),
        "stats": _generate_forecast_rows(
            rng, lambda rng: [_generate_flow(rng, gaps=0.01) for _ in range(6)]
        ),
        "observed": _generate_history_rows(rng, _generate_file_names(rng), 86400),
        "simulated": _generate_history_rows(rng, REACHES[:3], 0.5),
        "landing": _generate_landing_rows(rng),
        "archive": _generate_archive_rows(rng),
    }
    rows_by_table |= {
        "network": _build_network_rows(rows_by_table["simulated"]),
        "traits": _generate_station_attributes(random.Random(seed)),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _generate_flow(rng: random.Random, gaps: float = 0.0) -> float | None:
    """Return a random flow, usually a multiple of 1/4 so ties are common and sums are exact."""
    if rng.random() < gaps:
        return rng.choice([None, NAN])
    return rng.choice([0.0, -0.0, -1.5, *(rng.randrange(60) / 4 for _ in range(9))])


def _generate_catalogue_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for row_index in range(120):
        latitude, longitude = rng.choice(COORDINATES)
        coords = latitude - rng.random() / 100, longitude * (1 - rng.random() / 20000)
        if rng.random() < 0.15:
            coords = rng.choice(
                [(None, 1.0), (NAN, NAN), (0.0, 0.0), (12.0, 181.0), COORDINATES[0]]
            )
        station = rng.choice(
            [*STATIONS, None, "", "SPARE", *(f"C{n}" for n in range(15))]
        )
        category = rng.choice(["SW", "SW", "SW", "SW", "sw", "SW ", "GW", None])
        remarks = rng.choice([None, "", ' a,"b"\\', "x\r\ny\nz", "\r", '\\"', "#"])
        rows.append((row_index - 5, station, category, *coords, "FLOW", remarks))
    return rows


def _generate_member_flows(rng: random.Random) -> list:
    flows = [
        _generate_flow(rng, gaps=0.001)
        for _ in range(rng.choice([52, 52, 52, 52, 51, 54, 3, 1]))
    ]
    if len(flows) >= 52 and rng.random() < 0.4:
        flows[51] = rng.choice([None, NAN])
    return [rng.choice([None, []]) if rng.random() < 0.04 else flows]


def _generate_forecast_rows(rng: random.Random, generate_values) -> list[tuple]:
    rows = []
    for reach in REACHES:
        for issue_date in ISSUE_DATES:
            for load_hour in rng.sample(
                [9, 23.9999, 24, 26.5, 80], rng.choice([0, 1, 1, 1, 2, 3, 4])
            ):
                hours = (
                    LEAD_HOURS
                    if rng.random() < 0.9
                    else LEAD_HOURS[: rng.randrange(1, len(LEAD_HOURS))]
                )
                rows += [
                    (
                        reach,
                        issue_date,
                        at(h, issue_date),
                        *generate_values(rng),
                        at(load_hour, issue_date),
                    )
                    for h in hours
                ]
    redelivered_rows = [
        (*row[:-1], row[-1] + dt.timedelta(seconds=1)) for row in rows[:40]
    ]
    return rows + redelivered_rows + rng.sample(rows, 30)


def _generate_file_names(rng: random.Random) -> list[str]:
    suffixes = [
        "_FLOW_cmd.csv",
        "FLOW_cmd.csv",
        "_old_FLOW_cmd.csv",
        "_FLOW_cmd.csv.bak",
    ]
    gauged_stations = STATIONS[1:3] + STATIONS[4:]
    return [
        station + suffix
        for station in gauged_stations
        for suffix in rng.sample(suffixes, 2)
    ]


def _generate_history_rows(
    rng: random.Random, keys: list, scale_factor: float
) -> list[tuple]:
    rows = []
    load_times = [
        at(0, dt.date(2024, 3, 1)),
        at(26.5, dt.date(2024, 3, 9)),
        at(0, dt.date(2024, 4, 1)),
    ]
    for key_index, key in enumerate(keys):
        value = 1.0
        for days_ago in range([1200, 800, 70, 20][key_index % 4]):
            day = dt.date(2024, 3, 20) - days_ago * DAY
            if rng.random() < 0.03 or days_ago % 200 > 190:
                continue
            candidate_load_times = load_times if day.month == 3 else load_times[:2]
            for loaded_at in rng.sample(candidate_load_times, rng.choice([1, 1, 1, 2])):
                value = value if days_ago % 100 > 90 else _generate_flow(rng, gaps=0.03)
                rows.append((key, day, value and value * scale_factor, loaded_at))
    return rows + rng.sample(rows, 50)


def _build_network_rows(simulated_rows: list[tuple]) -> list[tuple]:
    return [
        (station, day, flow and flow * (n + 1), loaded_at)
        for n, station in enumerate([*STATIONS[:8], "UNLISTED"])
        for reach, day, flow, loaded_at in simulated_rows
        if reach == REACHES[n % 2]
    ]


def _generate_station_attributes(rng: random.Random) -> list[tuple]:
    numeric_values = [None, NAN, float("inf"), -999.0, 0.0, 0.3, 0.9, 250.0]
    structure_types = [None, "channel", "PUMP", "fish pass"]
    return [
        (
            station,
            rng.choice(structure_types),
            *rng.choices(numeric_values, k=5),
            n % 3 == 0,
        )
        for n, station in enumerate([*STATIONS[:-2], "SPARE"])
    ]


def _maybe_corrupt_csv(rng: random.Random, lines: list[list[str]]) -> str | None:
    """Serialize a header and data lines as CSV, often injecting a random defect."""
    row = rng.randrange(1, len(lines))
    column = rng.randrange(1, len(lines[0]))
    match rng.randrange(16):
        case 0:
            return rng.choice([None, "", "\r\n\n", "<html>asleep</html>"])
        case 1:
            lines[row][column] = rng.choice(
                [" 1", "1d", "0x10", "inf", "1e", ".", "--", "١"]
            )
        case 2:
            lines[row][column] = rng.choice(["", "nAn", "-2", "+.5", "3.", "1E-3"])
        case 3:
            lines[row][0] = (
                rng.choice(["2024-02-30", "2024-2-3", ""]) + lines[row][0][10:]
            )
        case 4:
            lines[row].append("1")
        case 5:
            lines.append([lines[1][0], *lines[-1][1:]])
        case 6:
            lines[0][column] = lines[0][column - 1]
        case 7:
            lines = [line[:column] + line[column + 1 :] for line in lines]
        case 8:
            lines = [line[:1] + line[:0:-1] for line in lines]
        case 9:
            lines = [line[::-1] for line in lines]
        case 10:
            lines = lines[:1]
    text = rng.choice(["\n", "\r\n", "\n\n"]).join(
        ",".join(line) for line in [*lines, []]
    )
    return text[: -rng.choice([1, 1, 1, 3, 40])] if rng.random() < 0.3 else text


def _generate_landing_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id in range(80):
        product = rng.choice(["ensembles", "stats"])
        issue_date = rng.choice(ISSUE_DATES[2:] + [ISSUE_DATES[3] + DAY])
        header = [f"ensemble_{n:02d}" for n in range(1, rng.choice([53, 52, 4]))]
        if product == "stats":
            header = [*names.STATISTIC_HEADERS.values(), "flow_mid"][
                : rng.choice([5, 6, 7])
            ]
        lines = [["datetime", *(name + names.PER_SECOND for name in header)]]
        for hours in (0, 3, 24, 26, 26.5):
            flows = (_generate_flow(rng, gaps=0.2 / len(header)) for _ in header)
            cells = ["" if flow is None else str(flow) for flow in flows]
            lines.append([f"{at(hours, issue_date)}+00:00", *cells])
        loaded_at = at(rng.choice([9, 9, 26.5, 90.0001]), issue_date)
        reach = rng.choice(REACHES)
        rows.append(
            (
                file_id - 3,
                reach,
                issue_date,
                product,
                _maybe_corrupt_csv(rng, lines),
                loaded_at,
            )
        )
    return [*rows, (999, 1, ISSUE_DATES[0], "records", "datetime,x\n", at(0))]


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    files = {"notes.txt": "x", "old/A1_FLOW_cmd_forecast_20230230.csv": "x"}
    for _ in range(120):
        issue_date = dt.date(2023, 12, 28) + rng.randrange(9) * DAY
        lines = [["date", *names.DAILY_MEMBER_HEADERS, *names.DAILY_STATISTIC_HEADERS]]
        for lead_days in range(16):
            n_steps = 8 if lead_days < 6 else 4 if lead_days < 15 else 1
            flows = [*range(51), 50, 37.5, 25 * n_steps, 12.5, 0]
            if rng.random() < 0.03:
                flows[rng.randrange(51, 56)] += rng.choice([-9, 9, 20])
            lines.append(
                [
                    str(issue_date + lead_days * DAY),
                    *(str(flow * lead_days) for flow in flows),
                ]
            )
        folder = rng.choice(
            [f"forecasted_boundary_{issue_date:%m_%Y}"] * 6 + ["attic", "z/z"]
        )
        suffix = rng.choice([".csv"] * 12 + [".csv.tmp"])
        path = f"{folder}/{rng.choice(STATIONS)}_FLOW_cmd_forecast_{issue_date:%Y%m%d}{suffix}"
        files[path] = _maybe_corrupt_csv(rng, lines)
    return list(files.items())
