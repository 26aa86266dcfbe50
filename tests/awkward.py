"""Small input tables covering edge cases: nulls, duplicates, ties, boundary values and skew toward one user.

All data, including the malformed messages and lines, is synthetic.
"""

import json
import random
from datetime import timedelta

from clickmill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tests.support import EPOCH, ms

START_MS = ms("2024-03-04T00:00")
USERS = [f"user-{i:x}" for i in range(16)] + ["USER-1", " user-2", "üser-3"]
SITES = [f"site{i}.test" for i in range(12)]
LISTED_SITES = [*SITES[:9], None, " WWW.Site10.test"]
CATEGORIES = [
    "Garden-tools",
    "garden tools",
    "Cables 3.0",
    "САМОВАРЫ",
    "a`${spark.master}",
    "unknown",
    "",
    None,
]
ITEMS = ["A-1", "a 1", "B.2", "Décor-3", "it's`${user.name}", "view_buy", None]
TYPES = ["view"] * 5 + ["buy"] * 3 + ["cart", "BUY", " view", None]
PRICES = [None, 0, -5, 10, 10, 99, 2_000_000_000]
AGES = [None, -1, 17, 18, 24, 25, 54, 55]
GENDERS = ["F", "M"] * 3 + ["f", "", None]
FILMS = ["98", " 98 ", "098", "7"]
COHORT_LISTS = [
    ("a.json", USERS[:6]),
    ("a.json", [None, USERS[4], "stranger"]),
    ("b.json", None),
    ("b.json", []),
]
EDGE_CASE_URLS = [
    None,
    "-",
    "http://",
    "http://null/",
    "http://localhost/",
    "HTTP://WWW.Site1.Test:80/",
    "http://www2.site2.test/a b",
    "http://awwwx.test/?q=%FF%FE",
    "http://site3.test/100%",
    "http%253A%252F%252Fsite4.test",
    ' http://site5.test/"quoted\\',
    "http://site6.test/with\ttab",
    "ftp://files.test/?u=https://site7.test",
    "http://old_name.test/",
    "http://Жук.test/",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"[]",
    b"{}",
    b"null",
    b"ping",
    b'{"uid":"a"',
    b'{"uid":"a"} x',
    b'{"uid":"\xff"}',
]
MALFORMED_RATING_LINES = [
    "",
    "1,98,5,1",
    "user\tfilm\trating\ttime",
    "1\t98\t5",
    "1\t98\t5\t1\t",
    "\t\t3\t",
    "1\t98\t3.5\t1",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_user():
        return choice([USERS[4], choice(USERS), choice([*USERS, None, None, None])])

    def random_valid_ts():
        # Use a half-hour grid with millisecond or minute offsets so that gaps land exactly on the thresholds.
        day = choice([0, 1, 2, 6, 7, 8, 15, 22])
        half_hour = choice([0, 1, 2, 3, 17, 18, 35, 36, 47])
        return (
            START_MS
            + day * DAY_MS
            + half_hour * 30 * MINUTE_MS
            + choice([0, 0, 0, 1, -1, MINUTE_MS])
        )

    def random_ts():
        return (
            random_valid_ts()
            if rng.random() < 0.9
            else choice([None, 0, -1, 1709510400])
        )

    def random_url():
        site = choice([SITES[0], choice(SITES), choice(SITES)])
        return choice(
            [
                f"http://{site}",
                f"https://www.{site}/a?b=1",
                f"https%3A%2F%2F{site}%2Fa",
                choice(EDGE_CASE_URLS),
            ]
        )

    def to_noisy_string(number):
        if number is None or rng.random() < 0.1:
            return choice([None, "n/a", f"{number}.75", f"{number},5"])
        return str(number)

    def make_event(ts):
        return (
            choice(TYPES),
            choice(CATEGORIES),
            choice(ITEMS),
            choice(PRICES),
            ts,
            random_user(),
        )

    def make_archive_row():
        event_type, category, item, price, ts, uid = make_event(random_ts())
        day = (EPOCH + timedelta(milliseconds=ts or 0)).strftime("%Y%m%d")
        fields = (
            event_type or "view",
            category,
            item,
            to_noisy_string(price),
            to_noisy_string(ts),
            uid,
        )
        return *fields, choice([day] * 8 + [None, "20240231"])

    def make_payload(append_ts):
        delay = choice(
            [
                0,
                0,
                1,
                -1,
                HOUR_MS,
                HOUR_MS + 1,
                2 * HOUR_MS,
                2 * HOUR_MS + 1,
                DAY_MS,
                append_ts + 1,
            ]
        )
        event_type, category, item, price, ts, uid = make_event(append_ts - delay)
        fields = {
            "event_type": event_type,
            "category": category,
            "item_id": item,
            "uid": uid,
            "extra": {"uid": "nested"},
        }
        numbers = {
            "item_price": choice([price, to_noisy_string(price)]),
            "timestamp": choice([ts, to_noisy_string(ts)]),
        }
        return json.dumps(
            fields | numbers,
            indent=choice([None, 1]),
            ensure_ascii=choice([True, False]),
        ).encode()

    def make_visits():
        return [
            choice([None] + [{"timestamp": random_ts(), "url": random_url()}] * 15)
            for _ in range(rng.randrange(12))
        ]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    append_times = sorted(
        START_MS + choice([28, 29, 30]) * DAY_MS + rng.randrange(-6, 6) * 30 * MINUTE_MS
        for _ in range(400)
    )
    payloads = [
        choice(MALFORMED_MESSAGES) if rng.random() < 0.08 else make_payload(ts)
        for ts in append_times
    ]
    payloads = [
        choice(payloads[: i + 1]) if rng.random() < 0.1 else payload
        for i, payload in enumerate(payloads)
    ]
    labels = [
        "view_a_1",
        "buy_a_1",
        "view_b.2",
        "view_B.2",
        "buy_décor_3",
        "view_retired",
        "cart_a_1",
    ]
    ratings = [
        f"{rng.randrange(6)}\t{choice(FILMS)}\t{rng.randrange(7)}\t{i}"
        for i in range(120)
    ]
    return {
        "visit_log": with_duplicates(
            [
                (random_user(), to_noisy_string(random_ts()), random_url())
                for _ in range(600)
            ]
        )
        + [(None, None, None)]
        + [
            (USERS[5], str(START_MS + step // 2 * 6000), random_url())
            for step in range(30)
        ],
        "weblogs": with_duplicates(
            [(random_user(), choice([None] + [make_visits()] * 9)) for _ in range(90)]
        ),
        "cohort_lists": COHORT_LISTS,
        "client_profiles": [(uid, choice(AGES), choice(GENDERS)) for uid in USERS[2:]]
        + [("idle", 40, "F")],
        "domain_cats": with_duplicates(
            [(choice(LISTED_SITES), choice(CATEGORIES)) for _ in range(16)]
        ),
        "shop_visits": [
            (doc_id, category, event_type, *rest)
            for doc_id, (event_type, category, *rest) in enumerate(
                with_duplicates([make_event(random_ts()) for _ in range(400)])
            )
        ],
        "shop_topic": [
            (
                180_340 + i,
                choice([0, 0, 1, 5]),
                EPOCH + timedelta(milliseconds=ts),
                payload,
            )
            for i, (ts, payload) in enumerate(zip(append_times, payloads, strict=True))
        ],
        "event_archive": with_duplicates([make_archive_row() for _ in range(300)]),
        "matrix_snapshots": [
            (uid, label, rng.randrange(4), version)
            for version in ("20240225", "20240303")
            for uid in USERS
            for label in labels
            if rng.random() < 0.4
        ],
        "rating_lines": [
            (choice(["a.tsv", "b c.tsv"]), line)
            for line in with_duplicates(ratings + MALFORMED_RATING_LINES)
        ],
    }
