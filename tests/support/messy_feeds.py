"""Random test feeds with frequent data quality issues of every kind. All data, even corrupted text, is synthetic."""

import csv
import io
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

from stopwise.schema import TABLES
from tests.support.folders import write_data_folder, zip_files

# Edge-case names and locations: two feeds span the antimeridian, one is at the pole and two share a town.
FEED_COORDINATES = {
    "date line": (-16.5, 179.996),
    "007": (-16.5, -179.999),
    "_pôle=50%": (89.996, 10.0),
    "a:b+c[1]": (51.5, -0.003),
    "o'town": (51.5, 0.001),
}
TIME_ZONES = [
    "Europe/Lisbon",
    "America/Denver",
    "Asia/Kathmandu",
    "asia/tokyo",
    "Aa/Nowhere",
    "UTC",
    "SystemV/AST4",
]
NAMES = [
    "Oak",
    " oak ",
    "OAK",
    'Elm, "Old"',
    "Ash\nRow",
    "Yew",
    "Fir",
    "Café",
    "Café",
    "Ｚ",
    "😀",
    "青岚",
    "",
]
STOPS = [*(f"S{i}" for i in range(24)), "s1", " S1", "Ｚ", "😀"]
ROUTES = ["R1", "R2", "R3", "R7", "r1", ""]
SERVICES = ["WK", "WE", "ALL"]
TRIPS = [f"T{i}" for i in range(14)]
SHAPES = ["H1", "H2", "H3"]

MALFORMED = {
    "int": ["", "1.0", "x", "1234567890", "１", "1\n", "\t2"],
    "number": ["", "NaN", "Infinity", "1e999", "1,5", "0x10", "1d", "."],
    "flag": ["", "2", "ja", "true\n"],
    "date": ["20240230", "2024-01-01", "2024011", "20241301"],
    "clock": [
        "",
        "6:00",
        "1000:00:00",
        "06:000:00",
        "-1:00:00",
        "99999999:00:00",
        "6:00:00\n",
    ],
}


def _format_time(rng: random.Random, seconds: int) -> str:
    return rng.choice(["{:02}:{:02}:{:02}", "{}:{}:{}"]).format(
        seconds // 3600, seconds // 60 % 60, seconds % 60
    )


def _random_coordinates(rng: random.Random, feed: str) -> tuple[str, str]:
    lat, lon = FEED_COORDINATES[feed]
    lon_offset = rng.uniform(-0.006, 0.006) if lat < 89 else rng.uniform(-180, 180)
    jittered = (
        f"{lat + rng.uniform(-0.005, 0.004):.6f}",
        f"{(lon + lon_offset + 180) % 360 - 180:.6f}",
    )
    return rng.choices(
        [jittered, (str(lat), str(lon)), ("0", "0.0"), ("+1.6e2", ".5")], [20, 2, 1, 1]
    )[0]


def _add_trip_rows(rng: random.Random, trip: str, rows: dict[str, list]) -> None:
    route = rng.choice(ROUTES)
    for _ in range(rng.choice([1, 1, 1, 2])):
        rows["trips"].append(
            [route, rng.choice(SERVICES), trip, *map(rng.choice, (NAMES, "01", SHAPES))]
        )
        route = rng.choice([route, *ROUTES[:2]])
    arrival = 21600
    sequence = rng.choice([-3, 0, 1, 99_990])
    for stop in rng.choices(STOPS, k=rng.randint(1, 7)):
        departure = arrival + rng.choice([0, 0, 30])
        label = rng.choice([route, route.replace("R", "L"), "L1"])
        rows["stop_times"].append(
            [
                label,
                "0",
                trip,
                _format_time(rng, arrival),
                _format_time(rng, departure),
                stop,
                str(sequence),
            ]
        )
        arrival = departure + rng.choice([0, 3, 60, 90, 150, 300, -120])
        sequence += rng.choice([0, 1, 1, 1, 2, 20_000])
    for _ in range(rng.randint(0, 4)):
        start = rng.choice([7, 7, 8, 8, 9, 23, 24, 100]) * 3600
        end = start + rng.choice([-600, 0, 1500, 3600, 3600, 7200])
        times = _format_time(rng, start), _format_time(rng, end)
        rows["frequencies"].append(
            [trip, *times, str(rng.choice([-60, 0, 120, 600, 900, 1100]))]
        )


def _generate_clean_feed(rng: random.Random, feed: str) -> dict[str, list]:
    rows = defaultdict(list)
    rows["agency"] = [
        [f"A{n}", "Agency", None, zone, None, "en"]
        for n, zone in enumerate(rng.sample(TIME_ZONES, 2))
    ]
    for route in [*ROUTES, "R1"]:
        mode = rng.choice(["BUS", " bus", "MRT", ""])
        names = route.replace("R", "L"), rng.choice(NAMES)
        rows["routes"].append(
            [route, "A1", *names, None, "3", "F00", "FFF", mode, "ok"]
        )
    for stop in [*STOPS[1:], "S2", "S3"]:
        stop_fields = [stop, rng.choice(NAMES), *_random_coordinates(rng, feed), "BUS"]
        accessible_flag = rng.choice(["1", "0", "Yes", "F"])
        rows["stops"] += [
            [*stop_fields, route, None, accessible_flag, "ok", None]
            for route in rng.sample(ROUTES, 2)
        ]
    for service in [*SERVICES, "ALL", "WK"]:
        start = rng.choice(["20231201", "20240101", "20240108"])
        end = rng.choice(["20240107", "20240205", "20991231", "20241231"])
        rows["calendar"].append(
            [service, *rng.choices(["1", "y", "TRUE", "0"], k=7), start, end]
        )
    for trip in TRIPS:
        _add_trip_rows(rng, trip, rows)
    rows["stop_times"] += [
        [*row[:2], "twin", *row[3:]] for row in rows["stop_times"] if row[2] == "T1"
    ]
    for shape in SHAPES:
        for _ in range(rng.choice([1, 9, 30])):
            rows["shapes"].append(
                [shape, *_random_coordinates(rng, feed)[::-1], str(rng.randint(-2, 25))]
            )
    return rows


def _corrupt_rows(
    rng: random.Random, table: str, rows: list[list], malformed_rate: float
) -> list[list]:
    def corrupt_value(column: str, value: str | None) -> str | None:
        column_type = TABLES[table].kinds.get(column)
        if value is None or rng.random() < 0.03:
            return None
        if column_type and rng.random() < malformed_rate:
            return rng.choice(MALFORMED[column_type])
        return f" {value}  " if column_type and rng.random() < 0.03 else value

    corrupted_rows = ([*map(corrupt_value, TABLES[table].columns, row)] for row in rows)
    return [
        row
        for row in corrupted_rows
        for _ in range(rng.choices([0, 1, 2, 3], [1, 25, 2, 1])[0])
    ]


def _build_archive(
    rng: random.Random, rows: dict[str, list], malformed_rate: float
) -> bytes:
    files = {}
    for table in rng.sample(list(TABLES), rng.choice([7, 8, 8])):
        header = [*TABLES[table].columns, "extra"]
        column_order = rng.sample(range(len(header)), len(header))
        records = [
            [*row, "x"]
            for row in _corrupt_rows(rng, table, rows[table], malformed_rate)
        ]
        buffer = io.StringIO(newline="")
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows(
            [record[i] for i in column_order]
            for record in [[*map(str.title, header)], *records]
        )
        files[f"{table}.txt"] = rng.choice(["", "\ufeff"]) + buffer.getvalue()
    return zip_files(files)


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = []
    for _ in range(160):
        day = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            rng.choice([0, 5, 6, 7, 7, 14, 25, 69, 90])
        )
        hours = rng.choice([0, 0, 1, 8, 15.75, 16, 23])
        seconds = rng.choice([0, 0, 29.5, 150, 899])
        as_of = day + timedelta(hours=hours, seconds=seconds)
        station_key = rng.choice([*FEED_COORDINATES, "nobody"]), rng.choice(
            ["S1", "S2", "gone", *STOPS]
        )
        viewer = rng.choice([1, 2, 3, None])
        for _ in range(rng.randint(1, 4)):
            limit = rng.choice([None, None, -1, 0, 1, 3, 40])
            delay = timedelta(seconds=rng.choice([1, 1, 1, 3600, 3600.5]))
            requests += [
                (len(requests), *station_key, as_of, limit, viewer, as_of + delay)
            ] * rng.choice([1, 1, 1, 2])
            as_of += timedelta(seconds=rng.choice([0, 30, 90, 90.001, 700]))
    rng.shuffle(requests)
    return requests


def _generate_journey_requests(rng: random.Random) -> list[tuple]:
    requests = []
    for request_id in range(150):
        feed = rng.choice(list(FEED_COORDINATES))
        endpoints = (
            feed,
            rng.choice(STOPS),
            rng.choice([feed, feed, feed, *FEED_COORDINATES]),
            rng.choice([*STOPS, "gone"]),
        )
        depart_at = datetime(2024, 1, rng.choice([8, 8, 13]), tzinfo=UTC) + timedelta(
            hours=rng.uniform(-8, 4)
        )
        requests += [(request_id, *endpoints, depart_at)] * rng.choice([1, 1, 2])
    return requests


def write_messy_folder(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    history, downloads = defaultdict(list), {}
    for feed, malformed_rate in zip(FEED_COORDINATES, [0.02, 0, 0, 0, 0.05]):
        rows = _generate_clean_feed(rng, feed)
        for week in rng.sample(range(5), rng.randint(1, 4)):
            published_at = datetime(2023, 12, 18, tzinfo=UTC) + timedelta(weeks=week)
            for table in rng.sample(list(TABLES), rng.choice([7, 8, 8])):
                batch = _corrupt_rows(rng, table, rows[table], malformed_rate)
                for days_late in rng.choice([[0], [0], [0], [10], [0, 1]]):
                    lineage = (
                        feed,
                        f"{published_at:%Y%m%dT%H%M%SZ}",
                        published_at + timedelta(days_late),
                    )
                    history[table] += [(*row, *lineage) for row in batch]
        for batch_id in rng.sample(
            ["20240101T000000Z", "20240201T000000Z", "20240202T000000Z"], 2
        ):
            downloads[f"gtfs_static/{feed}/{batch_id}.zip"] = _build_archive(
                rng, rows, rng.choice([0, 0, 0, 0.02])
            )
        corrupt_archives = [b"", b"not a zip", _build_archive(rng, rows, 0)[:-30]]
        downloads[f"gtfs_static/{feed}/20240203T000000Z.zip"] = rng.choice(
            corrupt_archives
        )
        downloads[f"gtfs_static/{feed}/latest.zip"] = _build_archive(rng, rows, 0)
    return write_data_folder(
        folder,
        history,
        _generate_requests(rng),
        downloads,
        _generate_journey_requests(rng),
    )
