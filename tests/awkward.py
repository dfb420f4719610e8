"""A small synthetic ratings dataset covering edge cases, malformed records and data skew."""

import random
from datetime import datetime, timedelta

HOT_USER, HOT_ITEM = 1, 1
WEEK_SECONDS = 604_800
# A week-rounding boundary (Wednesday noon) and a year boundary (New Year's midnight), in UTC.
TURNOVER, NEW_YEAR = 1_515_585_600, 1_514_764_800

EDGE_CASE_IDS = [None, -1, 0, 2**63 - 1, -(2**63), 2**32 + 5]
EDGE_CASE_RATINGS = [None, -1.0, 0.0, 3.25, 5.5, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -43_201,
    -43_200,
    TURNOVER,
    TURNOVER - 1,
    NEW_YEAR,
    NEW_YEAR - 1,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_TITLES = [
    None,
    "",
    "2317",
    "No Year",
    "Trailing (1999) ",
    "Series (1991-1994)",
    "Wide（２００４）",
    "Signed (-995)",
    'The "Quoted", 🎬 (2018)',
    "Later 2019🎬",
    "Twin (2001)",
    "Twin (2001)",
]
EDGE_CASE_GENRES = [None, "", "|", " drama |Drama|", "Rêverie|Farce", "FARCE|drama"]

# These lines are deliberately corrupted.
EDGE_CASE_RATING_LINES = [
    "",
    "user::item::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    '"1::2::3::4',
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::.5::4",
    "1::2::1e1::4",
    "+1::2::3::4",
    "1.0::2::3::4",
    "1:::2::3::4",
    "::::::",
    "1\t::2::3::4",
    "１::2::3::4",
    "1::2::3::4 ",
    "9223372036854775808::2::3::4",
    "1::2::9223372036854775808.5::4",
    "-9223372036854775808::2::-1::1515585600",
    " 007 :: 0000000000000000000000002 :: 3.50 :: 1515585600 ",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "::No Id (1990)::Drama",
    "3",
    "4::Only Title (1988)",
    " 005 ::Padded (1977)::Drama",
    '6::"Quoted" One (1995)::Drama::More',
    "7:::Colon (2000):::",
    "300::New (2015)::",
    "8::Again (2003)::Farce",
    "99999999999999999999::Too Large (2000)::Drama",
]


def make_edge_case_tables():
    """Return rows by table name. A hot user and a hot movie each have a third of the ratings; a sixth are identical."""
    rng = random.Random(7)

    def maybe_edge_case(default, edge_cases, probability=0.05):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_rating(users=150, items=100, weeks=12):
        user_id = maybe_edge_case(
            HOT_USER if rng.random() < 0.2 else int(users ** rng.random()),
            EDGE_CASE_IDS,
        )
        item_id = maybe_edge_case(
            HOT_ITEM if rng.random() < 0.2 else rng.randint(1, items), EDGE_CASE_IDS
        )
        rating = (
            min(
                10,
                max(
                    1,
                    round(
                        7 + (item_id or 0) % 5 - (user_id or 0) % 4 + rng.gauss(-1, 1.5)
                    ),
                ),
            )
            / 2
        )
        rating = maybe_edge_case(rating, EDGE_CASE_RATINGS)
        return (
            user_id,
            item_id,
            rating,
            maybe_edge_case(
                NEW_YEAR + rng.randint(-6 * WEEK_SECONDS, weeks * WEEK_SECONDS),
                EDGE_CASE_TIMESTAMPS,
            ),
        )

    titles = EDGE_CASE_TITLES + [
        f"Film {i} ({rng.choice([1980, 1992, 1993, 2005, 2017])})" for i in range(80)
    ]
    genres = ["Drama", "Farce", "Drama|Farce", "Saga"]
    movies = [
        (item_id, title, maybe_edge_case(rng.choice(genres), EDGE_CASE_GENRES, 0.3))
        for item_id, title in enumerate(titles, start=-1)
    ]
    movies += [
        (2**63 - 1, "Last (2010)", "Saga"),
        (105, "Unrated (1950)", "Noir"),
        (106, "Unrated (2005)", "Saga"),
    ]

    events = []
    for i in range(700):
        logged_at = datetime(2018, 1, 1) + timedelta(hours=3 * i)
        events.append(
            (i * 37 % 701, *make_rating(users=200, items=110, weeks=16), logged_at)
        )
    delays = [0, 1, -1, WEEK_SECONDS, WEEK_SECONDS + 1, 3600, WEEK_SECONDS // 2]
    requests = [
        (
            i,
            user_id,
            item_id,
            ts if ts is None or abs(ts) > 2 * 10**9 else ts - rng.choice(delays),
        )
        for i, (_, user_id, item_id, _, ts, _) in enumerate(rng.choices(events, k=600))
    ]

    rating_lines = ["::".join(map(str, make_rating(weeks=0))) for _ in range(1500)]
    movie_lines = [
        f"{item_id}::{title or ''}::{movie_genres or ''}"
        for item_id, title, movie_genres in movies[:60]
    ]
    return {
        "ratings": [make_rating() for _ in range(4000)]
        + [(HOT_USER, HOT_ITEM, 4.0, TURNOVER)] * 800,
        "probe_ratings": [make_rating(users=200, items=110) for _ in range(600)]
        + [(999, 2, 3.0, NEW_YEAR + 40 * WEEK_SECONDS)],
        "movies": movies,
        "rating_lines": list(
            enumerate(rating_lines + rating_lines[:40] + EDGE_CASE_RATING_LINES)
        ),
        "movie_lines": list(enumerate(movie_lines + EDGE_CASE_MOVIE_LINES)),
        "rating_feed": events + rng.choices(events, k=100),
        "score_requests": requests,
        "lineitem": [
            (
                maybe_edge_case(rng.randint(1, 30), EDGE_CASE_IDS),
                maybe_edge_case(rng.randint(1, 5), EDGE_CASE_IDS),
                rng.choice(["A", "a", "A ", "", None]),
                maybe_edge_case(
                    float(rng.randint(1, 50)),
                    [None, float("nan"), float("inf"), float("-inf")],
                ),
            )
            for _ in range(400)
        ],
    }
