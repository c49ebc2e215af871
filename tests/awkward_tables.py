"""Small edge-case tables. All values, including the corrupted ones, are synthetic test data."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan

from tests.support import make_packet, make_payload
from voltreel.plans.actors import FEATURED_ACTOR

# Falls in the daylight saving time gap of the test session's time zone.
START = datetime(2024, 3, 10, 2, 0, 0)
START_SECONDS = 1_710_036_000


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000beef"


VALID_PACKET = make_packet(1, 1.5)
PAYLOADS = [
    make_payload("cell", START_SECONDS, 1, 1.0),
    make_payload("cell", START_SECONDS, 1, 2.0),
    make_payload("cell", f"+0{START_SECONDS}", 1, 1.0),
    make_payload("cell", START_SECONDS, 2, 0.0),
    make_payload("cell", START_SECONDS, 2, -0.0),
    make_payload("cell", START_SECONDS - 60, 3, 4.0),
    make_payload("cell", START_SECONDS - 60, 3, nan),
    make_payload("unit", -1, -128, inf),
    make_payload("nit", -3601, 127, 1e-45),
    make_payload("u nit u", 2**31 - 1, 5, 3.4e38),
    make_payload("Unit", -(2**31), 4, -inf),
    make_payload("stored", 0, 1, nan),
    f"uu'unit', 7, {make_packet(1, 2.5, crc=0).upper()}ABC,,,",
    f"\t[ 'cell' ,\x00 8\r, {VALID_PACKET} ]\r\n",
    None,
    "",
    ",,,",
    f"cell,9,{VALID_PACKET}, ",
    f"cell,{VALID_PACKET}",
    f"uu,9,{VALID_PACKET}",
    f"cell,{2**31},{VALID_PACKET}",
    f"cell,9.0,{VALID_PACKET}",
    f"cell,٩,{VALID_PACKET}",
    f"cell,9\x7f,{VALID_PACKET}",
    f"cell,9,{VALID_PACKET[:-1]}",
    f"cell,9,{VALID_PACKET} ",
    "cell,9, ",
]
LOG = [(10 * n - 50, timestamp_at(n % 3 / 2), text) for n, text in enumerate(PAYLOADS)]
LOG += [
    (900, datetime(1969, 12, 31, 23, 59, 59, 500_000), make_payload("old", -61, 1, 1.0))
]

READINGS = [
    *(("spiky", 60 * n, 4, 500.0 if n == 7 else 20.0 + n % 2, n) for n in range(40)),
    *(("flat", 300 * n, 1, 0.1, None) for n in range(30)),
    *(
        ("battery", time, data_type, value, 1)
        for time, volts, amperes in [
            (-301, 12.0, 1.0),
            (-1, 12.0, -2.0),
            (299, 12.5, 3.0),
            (600, 12.5, 3.0),
            (650, nan, 3.0),
            (700, 12.0, None),
            (750, 11.0, -1.0),
            (86_399, 12.0, 2.0),
            (86_400, 12.0, -0.0),
            (2**18 - 1, 13.0, inf),
            (2**18, None, 1.0),
            (2**40, -inf, None),
        ]
        for data_type, value in [(2, volts), (3, amperes)]
    ),
    ("Battery", 5, -3, 1.0, 0),
    ("", 5, 5, None, None),
    ("stored", 0, 1, 9.0, 9),
    ("stored", 0, 2, None, None),
]

VIDEOS = [
    (
        make_uuid(1),
        "Ombrelth River",
        2010,
        "2014",
        "Movie",
        ["Comedy", "Comedy", None],
        " 3.0\n",
        "G",
    ),
    (
        make_uuid(2),
        "ombrelth river",
        2010,
        "2014",
        "movie",
        ["Dark Comedy", "comedy"],
        "+3.1",
        None,
    ),
    (make_uuid(3), None, None, " 2014", "Movie", [None], "3,5", "R"),
    (make_uuid(4), "", 2010, "2014", "Movie", None, "", "R"),
    (make_uuid(5), "Twin", 0, None, "Movie ", [], "NaN", "R"),
    (make_uuid(6), "Twin", 0, None, None, [], None, "R"),
    (make_uuid(7), "😀", 2010, "", "Short", ["～", "😀", "Comedy", ""], "3.", "G"),
    ("é", "Short id", 1999, "", "Short", ["😀", "Comedy"], "1e1", "G"),
    ("", "Empty id", None, "", "Short", ["Comedy"], ".5", "G"),
]
MOVIES = [
    (make_uuid(11), "One", 2010, ["😀", "～", None, "Drama"], 7.5),
    (make_uuid(12), "Two", None, [], nan),
    (make_uuid(13), None, None, None, None),
    (make_uuid(14), "Four", 1980, ["Drama", "Drama"], -1.0),
    (make_uuid(15), "Unlisted", 1980, ["War"], inf),
]
PLAYLISTS = [
    ("a", "b:c", 2010, "One", make_uuid(11)),
    ("a", "b:c", None, "Two", make_uuid(12)),
    ("a", "b:c", 1980, "four", make_uuid(14)),
    ("a:b", "c", None, None, make_uuid(13)),
    ("a:b", "c", None, "One", make_uuid(11)),
    ("a", "B:c ", 1999, "Stale", make_uuid(13)),
    ("a", "B:c ", 2010, "One", make_uuid(11)),
    ("a", "B:c ", None, None, make_uuid(99)),
    ("z", "", 2001, "Gone", make_uuid(99)),
]
RATINGS = [
    *(
        (make_uuid(1), f"user{n}", 5 if n < 7 else 4, timestamp_at(n))
        for n in range(20)
    ),
    (make_uuid(2), "user0", None, None),
    (make_uuid(2), "user1", 2**31 - 1, timestamp_at(0)),
    (make_uuid(3), "user1", 2**31 - 1, timestamp_at(0)),
    (make_uuid(1).upper(), "user1", 0, None),
    (make_uuid(98), "user1", 3, timestamp_at(0)),
]
CASTS = [
    *(
        (
            FEATURED_ACTOR,
            f"2020-01-0{n % 3}",
            make_uuid(n),
            title,
            description,
            year,
            rating,
        )
        for n, (title, description, year, rating) in enumerate(
            [
                ("Driver", None, 2000, 7.0),
                ("RIVER ", "", 2000, 7.5),
                (None, "two\nlines %s", None, 8.0),
                ("Driver", "later id", None, 8.0),
                ("", "no title", 2001, 0.0),
                ("Low", "x", 2001, -0.0625),
                ("Odd", None, 2002, nan),
                ("Endless", None, 2003, inf),
                ("Unrated", None, 2004, None),
                (None, None, 2005, 1.0),
                ("😀", None, 2006, 2.0),
                ("～", None, 2006, 2.0),
                ("Below", None, 2007, -2.25),
            ]
        )
    ),
    (FEATURED_ACTOR, "2021-05-05", make_uuid(1), "RIVER ", "", 2000, 7.25),
    (FEATURED_ACTOR.lower(), "2020-01-01", make_uuid(1), "River", None, 2000, 1.0),
    (FEATURED_ACTOR.lower(), "2020-01-01", make_uuid(50), "b", None, 1990, 0.0),
    (FEATURED_ACTOR.lower(), "2020-01-02", make_uuid(50), "a", None, 1990, -0.0),
    ("", "", make_uuid(50), None, None, None, None),
    ("😀", "2020-01-01", make_uuid(51), "Duo", None, 2000, 1.0),
    ("～", "2020-01-01", make_uuid(51), "Duo", None, 2000, 1.0),
    ("Solo", "2020-01-01", make_uuid(52), "Solo", None, 2000, 1.0),
    ("Solo\0", "2020-01-01", make_uuid(53), "Solo", None, 2000, 1.0),
]
DETAILS = {"country": "Ostrevia", "language": None, "runtime": 90}
BLANK_DETAILS = dict.fromkeys(DETAILS)
FAVORITES = [
    ("Driver", "2020-01-00", "2000", "G", ["b", "a", "a"], "old", DETAILS),
    ("Odd", "2020-01-00", "2002", None, [], "to be cleared", None),
    ("Kept", "", None, "R", None, None, BLANK_DETAILS),
    ("", "2020", None, "R", ["x"], None, None),
]
UPDATES = [
    (5, "Driver", "2020-01-00", ["details"], ["not written"], None),
    (3, "Driver", "2020-01-00", ["details", None], None, BLANK_DETAILS),
    (7, "Odd", "2020-01-00", ["genres", "details"], ["x"], DETAILS),
    (8, "Odd", "2020-01-00", ["genres"], [None], BLANK_DETAILS),
    (-1, "Kept", "", ["genres", "genres"], ["😀", None, "～", "😀", ""], None),
    (9, "New", "2020", ["genres"], None, DETAILS),
    (10, "Never", "2020", ["Genres", None], ["x"], DETAILS),
    (11, "Never", "2020", None, ["x"], DETAILS),
    (12, "", "2020", ["genres"], ["y"], None),
    (13, None, "2020", ["genres"], ["y"], None),
    (14, "Driver", None, ["genres"], ["y"], None),
]
EXPORT_LINES = [
    "video_id,title,release_year,video_type,mpaa_rating",
    f"{make_uuid(1)},First,1999,Movie,G",
    f"{make_uuid(1).upper()},,,,",
    f'{make_uuid(30)}, "New" ,0042,Short,',
    f'{make_uuid(30)}, "New" ,0042,Short,',
    f'{make_uuid(2)},"With, comma",1999,Movie,G',
    f"{make_uuid(2)},Bad year,99,Movie,G",
    f"{make_uuid(2)},Bad year,1999\n,Movie,G",
    f"{make_uuid(2)}\n,Bad id,1999,Movie,G",
    ",,,,",
    ",,inner,,",
    "",
    None,
]
TITLE_LINES = [
    *[
        "Frost, 2010",
        "Frost, 2010",
        "A, B,\t+02010 ,,",
        "2010",
        "2010, Frost",
        "Frost, 2010, ",
    ],
    *[
        "Frost 2010",
        "Frost, -2010",
        "Frost, 99999999999",
        "😀😀, 2010",
        ", 2010",
        "short",
        ",",
        "",
        None,
    ],
]
CLICKED_VIDEO_IDS = [
    make_uuid(1),
    make_uuid(3),
    make_uuid(7),
    make_uuid(1).upper(),
    make_uuid(77).upper(),
    f"{make_uuid(78)}\n",
    "",
    None,
]
CLICKS = [
    *(
        (timestamp_at(second), feed, line)
        for second, feed, line in product([0, 3.999], [1, 2, 3], CLICKED_VIDEO_IDS)
    ),
    *((timestamp_at(4), 1, make_uuid(n)) for n in range(1, 8)),
    (timestamp_at(299.5), 2, make_uuid(77)),
    (timestamp_at(300), 1, make_uuid(2)),
    (timestamp_at(-86_400), 1, make_uuid(2)),
    *(
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), feed, make_uuid(2))
        for feed in (1, 2)
    ),
]
TEXTS = ["a b  a ", " a", "", "   ", None, "a\tb\u00a0A \n", "é e\u0301", "a b  a "]

TABLES = {
    "device_log": LOG[::-1] + LOG[::2],
    "device_readings": READINGS,
    "videos": VIDEOS,
    "movies": MOVIES,
    "playlists_by_user": PLAYLISTS,
    "ratings_by_video": RATINGS,
    "videos_by_actor": CASTS,
    "favorite_movies": FAVORITES,
    "favorite_updates": UPDATES + UPDATES[::2],
    "file_lines": [
        *((n, "videos.csv", line) for n, line in enumerate(EXPORT_LINES)),
        *((100 + n, "titles.txt", line) for n, line in enumerate(TITLE_LINES)),
        (200, "other.txt", "Frost, 2010"),
    ],
    "click_feed": CLICKS,
    "text_feed": [(timestamp_at(-n), text) for n, text in enumerate(TEXTS)],
}
