"""A small synthetic dataset of edge-case rows for the tests."""

import random
from datetime import date, datetime, timedelta

from tests.support import write_tables

NAN, INF = float("nan"), float("inf")

# IDs that are easily conflated or mangled, plus one that is missing from the station tables.
STATION_IDS = [
    "10",
    "9",
    "09",
    "9 ",
    'q"uote',
    "Åsa",
    "pole",
    "east",
    "west",
    "unknown",
]

STATIONS = [
    ("10", 59.4113, 18.0578, "at the standard place"),
    ("9", 59.4113, 18.0578, "same position"),
    ("09", 59.4150, 18.0578, "411 m north"),
    ("9 ", 59.4190, 18.0578, "445 m further"),
    ('q"uote', 58.0, 15.0, "two positions"),
    ('q"uote', 58.0, 16.0, None),
    ('q"uote', 580.0, 17.0, "out of range"),
    ("Åsa", 65.5, 20.0, "repeated"),
    ("Åsa", 65.5, 20.0, "repeated"),
    ("pole", 90.0, 0.0, None),
    ("east", -17.0, 179.999, None),
    ("west", -17.0, -179.999, None),
    ("", 60.0, 14.0, "empty id"),
    ("nowhere", None, 15.0, None),
    ("nan", NAN, NAN, None),
    (None, 60.0, 15.0, "no id"),
]

# Dates near the year range boundaries, leap days and the default forecast date.
START_DATES = [
    date(1949, 12, 29),
    date(1959, 12, 30),
    date(1992, 12, 29),
    date(2012, 2, 26),
    date(2012, 7, 1),
    date(2013, 6, 30),
    date(2014, 12, 29),
    date(2016, 2, 26),
    date(2016, 12, 29),
]

# Deliberately malformed reading lines, followed by valid edge cases.
EDGE_CASE_READING_LINES = [
    "",
    ";;;",
    "station;date;time;value",
    "10;2013-07-01;06:00:00",
    "10,2013-07-01,06:00:00,3.5",
    ";2013-07-01;06:00:00;3.5",
    "10;1999-02-30;06:00:00;3.5",
    "10;03/05/1999;06:00:00;3.5",
    "10;2013-7-1;06:00:00;3.5",
    "10; 2013-07-01;06:00:00;3.5",
    "10;2013-07-01T06;06:00:00;3.5",
    *(
        f"10;2013-07-01;06:00:00;{bad}"
        for bad in ("", "NaN", "3,5", '"3.5"', "−3", "1e1", ".5")
    ),
    *(
        f"10;2013-07-01;06:00:00;{bad}"
        for bad in ("3.", "\t3", "3 ", "٣", "3 5", "--3")
    ),
    *(
        f"9;2013-07-02;{time};+3.50"
        for time in ("24:00:00", "6:00:00", "--:--", "", "23:30", "99")
    ),
    '09;2013-07-02;06:00:00; 10 ;";' + "ö" * 5000,
    " ;2013-07-02;06:00:00;-0.0",
]

# Deliberately malformed station lines are mixed in with valid ones.
STATION_LINES = [
    "id;name;height;lat;lon",
    "10;first;2;50.0;10.0",
    '9;"open quote;2; 59.4113 ;+18.0578;extra',
    "10;moved;2;59.5;18.1",
    "10;too far;2;91;18.1",
    "09;short;2;59.4",
    "",
    "Åsa;comma;2;65,5;20",
    "Åsa;fine;2;65.5;20",
    "new;;;-90;180",
    ";no id;2;60;15",
]


def _generate_readings(rng, get_values):
    rows = []
    for station in STATION_IDS:
        for start_date in rng.sample(START_DATES, 7):
            for day in (
                start_date + timedelta(offset)
                for offset in range(7)
                if rng.random() < 0.8
            ):
                for _ in range(rng.choice([1, 2, 5])):
                    received_at = datetime.fromordinal(
                        day.toordinal() + rng.choice([0, 1, 2, 400])
                    )
                    hour = rng.choice([0, 3, 4, 6, 12, 12, 23, 24, None])
                    rows.append(
                        (
                            station,
                            day,
                            hour,
                            rng.choice(get_values(station)),
                            received_at,
                        )
                    )
    day = date(2013, 7, 1)
    received_at = datetime(2018, 1, 1)
    rows += [(None, day, 6, 99.0, received_at), ("10", None, 6, 99.0, received_at)]
    rows += [("silent", day, 6, None, received_at), ("", day, 6, 1.0, received_at)]
    return rows + rng.sample(rows, 100) + [rows[0]] * 400


def _temperature_values(station):
    max_temp = {"10": 25.0, "9": 30.0, "09": 30.1}.get(station, 27.5)
    return [
        -12.5,
        -0.0,
        0.0,
        3.3,
        9.9,
        10.0,
        10.1,
        12.0,
        14.7,
        max_temp,
        None,
        NAN,
        INF,
    ]


def _precipitation_values(station):
    return [0.0, 0.0, 0.1, 0.2, -0.1, 0.7, 1.2345678, None, NAN, -INF]


def _boundary_precipitation_rows():
    """Return rows whose exact daily totals hit band boundaries that floating-point sums miss."""
    amounts = {
        "10": [0.1] * 1000,
        "9": [0.2] * 1000,
        "09": [150.0],
        "9 ": [150.0],
        "Åsa": [200.1],
    }
    day = date(2001, 8, 1)
    received_at = datetime(2001, 8, 3)
    return [
        (station, day, 12, mm, received_at)
        for station in amounts
        for mm in amounts[station]
    ]


def _number_lines(lines, file_names):
    """Assign non-consecutive line numbers, and file names that do not sort in line order."""
    lines_per_file = len(lines) // len(file_names) + 1
    return [
        (3 * n + 1, file_names[n // lines_per_file], line)
        for n, line in enumerate(lines)
    ]


def _generate_reading_lines(rng, rows):
    lines = [
        f"{station};{day};{'--' if hour is None else f'{hour:02d}'}:15:00;{value};ok"
        for station, day, hour, value, _ in rows
        if station is not None
    ]
    lines += EDGE_CASE_READING_LINES
    rng.shuffle(lines)
    return _number_lines(lines, ["z+last 100%.csv", "007", "_a=b.csv"])


def _generate_requests(rng):
    coordinates = [(59.4113, 18.0578), (58.5, 16.0), (89.9, 170.0), (-17.0, 180.0)]
    coordinates += [(-59.4113, -161.9422), (None, 18.0), (95.0, 18.0), (NAN, 18.0)]
    days = [date(2013, 7, 3), date(2013, 7, 4), date(2017, 1, 2), None]
    requested_at = datetime(2018, 12, 1)
    return [
        (
            n,
            *rng.choice(coordinates),
            rng.choice(days),
            rng.choice([4, 5, 24, None]),
            requested_at,
        )
        for n in range(1, 121)
    ]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    return write_tables(
        folder,
        temperature=_generate_readings(rng, _temperature_values),
        precipitation=_generate_readings(rng, _precipitation_values)
        + _boundary_precipitation_rows(),
        stations=STATIONS,
        region_stations=[
            *[
                ("10", "north"),
                ("10", "north"),
                ("10", "south"),
                ("9", "north"),
                ("9 ", "North"),
            ],
            *[("ghost", "north"), ("ghost", "empty"), ("09", None), (None, "south")],
        ],
        temperature_lines=_generate_reading_lines(
            rng, _generate_readings(rng, _temperature_values)
        ),
        precipitation_lines=_generate_reading_lines(
            rng,
            _generate_readings(rng, _precipitation_values)
            + _boundary_precipitation_rows(),
        ),
        station_lines=_number_lines(STATION_LINES, ["3", "2", "1", "0"]),
        region_lines=_number_lines(
            ["10;a", "10", "9;b;c", "", ";x", "9 ", "ghost"], ["region.csv"]
        ),
        forecast_places=[
            (1, "standard", 59.4113, 18.0578, date(2013, 7, 4)),
            (2, "standard again", 59.4113, 18.0578, date(2013, 7, 4)),
            (3, "leap day", 65.0, 20.0, date(2016, 2, 29)),
            (4, "far away", -60.0, 18.0, date(2015, 1, 1)),
            (5, "before everything", 58.0, 15.0, date(1900, 1, 1)),
            (6, None, -17.0, -180.0, date(2012, 7, 3)),
        ],
        forecast_requests=_generate_requests(rng),
    )
