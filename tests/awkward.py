"""Small synthetic tables covering edge cases and dirty data.

Each rating table has a user and an item above the sampling cap, a heavily duplicated row, nulls, non-finite
values, and ratings that are zero, negative or not a multiple of 0.5.
"""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import number_lines

RATING_VALUES = [
    0.5,
    1.0,
    2.0,
    2.5,
    3.0,
    3.0,
    3.5,
    3.5,
    4.0,
    4.0,
    4.5,
    5.0,
    3.7,
    0.0,
    -1.0,
    10.0,
]
EDGE_CASE_STRING_IDS = [
    "",
    " u1",
    "U1",
    "007",
    "7",
    "é",
    "Ａ",
    "\U0001f3b5",
    "x" * 300,
    "same",
]
LARGE_ID = 2**40 + 3

# Deliberately malformed and edge-case input lines.
MALFORMED_SONG_LINES = [
    "",
    " \t",
    "u1|s1",
    "u1\ts1\t4",
    "user|item|rating",
    "a|b|NaN",
    "a|b|3,5",
    "a|b|4f",
    "a|b|1e999",
]
EDGE_CASE_SONG_LINES = [
    "u1|s2|+4",
    "u2|s2| .5 |soon",
    "||35e-1|1717200000|extra",
    "u3|s3|4.\r",
    "u3|s4|2| 17",
    "u3|s5|-0",
]
MALFORMED_MOVIE_LINES = [
    "",
    "1::2::3",
    "1,2,3,4",
    "12.0::2::3::4",
    f"{2**63}::2::3::4",
    "1::2::good::4",
    "1::2::3::May",
]
EDGE_CASE_MOVIE_LINES = [
    " 007 :: +2 :: 4. :: -3 \r",
    "3::4::2.5::18::and::more",
    f"{-(2**63)}::1::5::0",
]


def _generate_pairs(
    rng: random.Random, users: list, items: list, make_user_id, make_item_id
) -> list[tuple]:
    pairs = [
        (rng.choice(users), rng.choice(items[: rng.choice([6, len(items)])]))
        for _ in range(500)
    ]
    pairs += [
        (users[0], rng.choice(items) if n % 4 else make_item_id(n)) for n in range(520)
    ]
    pairs += [
        (rng.choice(users) if n % 4 else make_user_id(n), items[0]) for n in range(520)
    ]
    return pairs


def _add_dirty_rows(rows: list[tuple]) -> list[tuple]:
    user, item, rating, *timestamps = rows[0]
    invalid_rows = [
        (None, item, rating),
        (user, None, rating),
        (None, None, None),
        (user, item, None),
    ]
    invalid_rows += [
        (user, item, value) for value in (math.nan, math.nan, math.inf, -math.inf)
    ]
    return rows + [(*row, *timestamps) for row in invalid_rows] + [rows[7]] * 300


def song_ratings() -> list[tuple]:
    rng = random.Random(1)
    users = [f"u{n}" for n in range(60)] + EDGE_CASE_STRING_IDS
    items = [f"s{n}" for n in range(60)] + EDGE_CASE_STRING_IDS
    pairs = _generate_pairs(rng, users, items, "fan{}".format, "rare{}".format)
    pairs += [("same", "same"), ("alone", "unheard")]
    pairs += [(f"chain{n}", f"link{n + step}") for n in range(12) for step in (0, 1)]
    pairs += [(f"twin{n}", f"cult{m}") for n in range(6) for m in range(6)]
    rows = []
    for user, item in pairs:
        received_at = datetime(2024, 5, 10, tzinfo=UTC) + timedelta(
            hours=rng.randrange(35 * 24)
        )
        late_event_time = received_at - timedelta(days=rng.randrange(30))
        rated_at = rng.choice(
            [received_at] * 6
            + [late_event_time, None, datetime(1970, 1, 1, tzinfo=UTC)]
        )
        rows.append((user, item, rng.choice(RATING_VALUES), rated_at, received_at))
    rows.append(("alone", "silent", 0.0, *rows[0][3:]))
    rows = _add_dirty_rows(rows)
    rng.shuffle(rows)
    return rows


def movie_ratings() -> list[tuple]:
    rng = random.Random(2)
    pairs = _generate_pairs(
        rng,
        [*range(50), LARGE_ID, -4],
        [*range(1, 70), LARGE_ID],
        (1000).__add__,
        (2000).__add__,
    )
    timestamps = [None, 0, -3, -604801] + [
        1719792000 + rng.randrange(-5_000_000, 2_000_000) for _ in range(200)
    ]
    rows = _add_dirty_rows(
        [
            (user, item, rng.choice(RATING_VALUES), rng.choice(timestamps))
            for user, item in pairs
        ]
    )
    rng.shuffle(rows)
    return rows


def personal_ratings() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (user, rng.randrange(1, 70), float(rng.randrange(6)), 8)
        for user in (0, 1, 900, 901)
        for _ in range(10)
    ]
    rows += [(902, item, 4.0, None) for item in [*range(1, 66), *range(2000, 2300, 4)]]
    rows += [(903, 1, 0.0, 1), (903, 2, -1.0, 1), (904, 99999, 5.0, 1)]
    return rows + [
        (None, 1, 5.0, 1),
        (0, None, 5.0, 1),
        (0, 3, math.nan, 1),
        (0, 4, math.inf, 1),
        rows[0],
    ]


def tables() -> dict[str, list[tuple]]:
    songs = song_ratings()
    movies = movie_ratings()
    personal = personal_ratings()
    titles = {1: None, 2: "", 3: " Café \U0001f3ac Nights ", 4: "Twin", 5: "Twin"}
    song_lines = [
        f"{user}|{item}|{rating}|{int(rated_at.timestamp()) + n % 3 - 1 if rated_at else ''}"
        for n, (user, item, rating, rated_at, _) in enumerate(songs)
    ]
    movie_lines = ["::".join(map(str, row)) for row in movies]
    catalog_lines = [f"{item}::Film {item}::Drama" for item in range(3, 80)]
    catalog_lines += [
        "1::Found",
        " +6 :: Padded ::x ",
        "7::",
        "8::A: B",
        "9:::Colon",
        "10::Old",
        "10::Néw\r",
    ]
    return {
        "song_ratings": songs,
        "movie_ratings": movies,
        "personal_ratings": personal,
        "movies": [
            (item, titles.get(item, f"Film {item}"))
            for item in [*range(1, 65), *range(2000, 3100)]
        ],
        "song_rating_lines": number_lines(
            song_lines + MALFORMED_SONG_LINES + EDGE_CASE_SONG_LINES
        ),
        "movie_rating_lines": number_lines(
            movie_lines + MALFORMED_MOVIE_LINES + EDGE_CASE_MOVIE_LINES
        ),
        "personal_lines": number_lines(["::".join(map(str, row)) for row in personal]),
        "movie_lines": number_lines([*catalog_lines, "", "11", "x::Bad id"]),
    }
