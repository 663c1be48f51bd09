"""Small synthetic versions of the standard tables, with deliberately dirty data."""

import random
from datetime import UTC, datetime, timedelta

from pannier.sources.tables import SCHEMAS, table_path
from tests.support import EDGE_CASE_IDS, frame, random_sets

YEAR_START = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)
# Timestamps at and just before the cutoffs and the week, month and epoch boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) - offset
    for day in ((2024, 7, 1), (2024, 10, 1), (2024, 11, 1), (1970, 1, 1))
    for offset in (timedelta(0), ONE_MICROSECOND)
]
USERS = [*EDGE_CASE_IDS, *(f"u{n}" for n in range(45))]
ITEMS = [*EDGE_CASE_IDS, *(f"i{n}" for n in range(23))]


def write_tables(spark, data_dir, tables):
    """Write every standard table to ``data_dir``. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        df = frame(spark, tables.get(name, []), schema)
        df.coalesce(2).write.parquet(table_path(data_dir, name))
    return str(data_dir)


def make_edge_case_tables():
    rng = random.Random(5)
    visits = _make_visits(rng)
    return {
        "visits": visits,
        "pair_lines": _make_pair_lines(rng, visits),
        "businesses": [
            (
                item,
                rng.choice(["Ash", "Ash", "Ash", "ash ", None]),
                rng.choice([*"abcd", "", None]),
            )
            for item in ITEMS[:-3]
        ],
        "erasures": [
            (request_id, *erasure)
            for request_id, erasure in enumerate(
                [
                    ("u1", None),
                    ("u1", None),
                    (None, "1"),
                    (None, None),
                    ("nobody", "1"),
                    ("", ""),
                ]
                + [visit[1:3] for visit in rng.sample(visits, 12)]
            )
        ],
        "user_labels": [
            (user, rng.choice([True, False, False, None])) for user in [*USERS, "gone"]
        ],
        "watch_sets": list(enumerate(_make_raw_itemsets(rng, 40))),
        "bundles": list(enumerate(_make_raw_itemsets(rng, 15))),
        "level_lists": [(n % 3, n % 4, _make_raw_itemsets(rng, 6)) for n in range(6)]
        * 2
        + [(8, 1, None), (9, 2, [])],
        "baskets": _make_baskets(rng),
        "chains": [
            (item, rng.choice([*"abcdxy", "unlisted", None])) for item in ITEMS[:20]
        ],
        "categories": [
            ("a", "top"),
            ("b", "top"),
            ("c", "a"),
            ("d", "orphan"),
            ("top", None),
            ("x", "y"),
            ("y", "x"),
        ],
        "lineitem": [
            (rng.randrange(-5, 60), rng.choice([*range(1, 30), None]), price)
            for price in [None, 0.0, 0.009, 0.01, -5.0, float("nan"), float("inf"), 2e9]
            + [rng.randrange(1, 10**6) / 1000 for _ in range(200)]
        ]
        * 2,
        "part": [(key, rng.choice([*EDGE_CASE_IDS[:9], None])) for key in range(1, 27)],
    }


def _make_visits(rng):
    pairs = [
        (user, business)
        for user, businesses in zip(
            USERS, random_sets(1, len(USERS), len(ITEMS), 8), strict=True
        )
        for business in sorted(businesses)
    ]
    pairs += [("crawler", business) for business in ITEMS]
    pairs += [(user, business) for user in USERS[14:21] for business in ITEMS[12:18]]
    pairs += [
        (f"regular{n}", business) for n in range(25) for business in ("pub", "taxi")
    ]
    pairs += [(f"passer{n}", f"kiosk{n}") for n in range(400)]
    pairs += [*rng.sample(pairs, 40), (None, "1"), ("1", None), (None, None)]
    gaps = [
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=4),
        timedelta(hours=4) + ONE_MICROSECOND,
    ]
    delays = [
        timedelta(hours=-1),
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24) + ONE_MICROSECOND,
    ]
    last_ts, visits = {}, []
    for visit_id, (user, business) in enumerate(pairs):
        start = rng.choice([YEAR_START, *BOUNDARY_TIMESTAMPS])
        event_ts = last_ts[user] = (
            last_ts.get(user, start) + rng.choices(gaps, [1, 8, 2, 1])[0]
        )
        visited_at = None if rng.random() < 0.02 else event_ts
        visits.append(
            (visit_id, user, business, visited_at, event_ts + rng.choice(delays))
        )
    return visits + rng.sample(visits, 20)


def _make_pair_lines(rng, visits):
    lines = [f"{user},{business}" for _, user, business, _, _ in visits]
    lines += ["user_id,business_id"] * 4 + [
        "User_ID,Business_ID",
        "user_id,business_id ",
    ]
    lines += ["", " ", ",", ",,", "no comma", "1;2", '"a,b",c', "a\u2028b,\tc"]
    rng.shuffle(lines)
    rows = [
        (min(index % 7, 4) - 1, index + 1, line) for index, line in enumerate(lines)
    ]
    single_line_files = ["user_id,business_id", "\ufeffuser_id,business_id", ""]
    return rows + [
        (file_id, 1, line) for file_id, line in enumerate(single_line_files, 8)
    ]


def _make_raw_itemsets(rng, count):
    pool = [*ITEMS[:6], *ITEMS[12:16], None, "unknown"]
    itemsets = [rng.choices(pool, k=rng.choice([1, 2, 2, 3, 4])) for _ in range(count)]
    return [*itemsets, itemsets[0][::-1], ITEMS[12:18], None, [], [None]]


def _make_baskets(rng):
    patterns = [["1", "a, b"], ["", "11", "2"], ["a", "a b", "o'hara"]]
    patterns += [['"q"', "\uff5e", "\U0001f950"]]
    rows = []
    for index in range(1200):
        members = [
            *rng.choice(patterns),
            *rng.choices([*ITEMS, None], k=2),
            f"rare{index % 300}",
        ]
        members = rng.sample(members, rng.randrange(len(members)))
        rows.append(
            (
                index - 100,
                rng.choice([*BOUNDARY_TIMESTAMPS, None]),
                members * rng.randint(1, 2),
            )
        )
    return [
        *rows,
        *rng.sample(rows, 50),
        (5000, YEAR_START, None),
        (5001, YEAR_START, ITEMS[:10]),
    ]
