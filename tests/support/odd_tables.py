"""Small tables covering the dirty data the jobs must handle. All data, including malformed JSON, is synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from pageledger import schemas
from tests.support.builders import answer, make_campaign_rows, page, write_parquet_file

SCHEMAS = {
    "url_day": schemas.PAGE_DAY,
    "url_day_mirror": schemas.PAGE_DAY,
    "url_day_writes": schemas.COLUMN_WRITE,
    "url_day_dump": schemas.DUMP_LINE,
    "share_requests": schemas.SHARE_REQUEST,
    "share_responses": schemas.SHARE_RESPONSE,
    "share_service": schemas.RECORDED_REPLY,
    "campaigns": schemas.CAMPAIGN,
    "campaigns_revised": schemas.CAMPAIGN,
}

DATES = [
    dt.date(2015, 9, 30),
    *[dt.date(2015, 10, day) for day in (1, 4, 5, 7, 8, 9, 10, 19)],
]
FRONT_PAGE = "https://a.example/"
URLS = [
    FRONT_PAGE,
    "http://a.example/",
    "https://A.example/ ",
    "https://a.example/#top",
    "https://a.example/news?from=/x/y",
    "https://b.example",
    'https://b.example/News/"quoted"\\back',
    "https://b.example/news/\U0001f600",
    "https://b.example/news/～",
    "HTTP://c.example/news/loud",
    "/no/host",
    "",
    *[
        f"https://{host}.example/{section}/page-{n}"
        for host in "ab"
        for section in ("news", "apps")
        for n in range(7)
    ],
]
# The last two tags sort differently by code point than by UTF-16 code unit.
RARE_TAGS = [
    "",
    "invalid",
    "processed",
    "Channel:Android",
    "channel:android ",
    "channel:androi",
    "gpenriched:v2",
]
RARE_TAGS += [
    "gpenriched:v3",
    "topic:café",
    "topic:café",
    None,
    "topic:\U0001f600",
    "topic:～",
]
CHANNELS = ["channel:android", "channel:android", "channel:software", "channel:games"]
TOPICS = [f"topic:t{n}" for n in range(5)]

CAMPAIGNS = [
    ("phones", "channel:android", 100.0),
    ("Phones", "channel:android", 7.5),
    ("tools", "channel:software", 150.0),
    ("twice", "topic:t0", 10.0),
    ("twice", "topic:t0", 20.0),
    ("moved", "channel:android", 30.0),
    ("moved", "topic:t1", 40.0),
    ("free", "topic:t2", 0.0),
    ("refund", "topic:t3", -12.25),
    ("huge", "channel:games", 5e6),
    ("nowhere", "topic:none", 5.0),
    ("unseen", "format:hidden", 9.0),
    ("control", "invalid", 3.0),
    ("", "", 1.0),
    ("\U0001f600", "topic:café", 2.0),
    ("～", "topic:～", 2.0),
]
REVISED_CAMPAIGNS = [
    *CAMPAIGNS[1:4],
    CAMPAIGNS[6],
    CAMPAIGNS[5],
    *CAMPAIGNS[8:],
    ("new", "topic:t4", 60.0),
]

BAD_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "<html>busy</html>",
    answer(1)[:-3],
    answer(1) + " and more",
    answer(1)[1:-1],
]
BAD_BODIES += [
    answer("null"),
    answer('"12"'),
    answer("true"),
    '[{"error":{}},' + answer(3)[1:],
]
BAD_LINES = [
    None,
    "",
    " ",
    "[]",
    "12",
    "null",
    '{"url":"u"',
    '{"url":"u","date":"2015-10-08"} {}',
    "{}",
]
BAD_FIELDS = [
    {"url": ""},
    {"url": 5},
    {"date": "2015-02-30"},
    {"date": "2015-10-8"},
    {"date": 20151008},
]
BAD_FIELDS += [
    {"pi": 2**31},
    {"pi": 1.5},
    {"pi": "1"},
    {"pif": "1"},
    {"rev": True},
    {"tags": "a"},
    {"tags": [1]},
]
BAD_FIELDS += [
    {"revs": []},
    {"revs": {"a": "1"}},
    {"counts": {"a": 1.5}},
    {"tags": [None]},
    {"revs": {"a": None}},
]


def make_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    page_days = _make_page_days(rng)
    requests = _make_requests(rng)
    return {
        "url_day": page_days,
        "url_day_mirror": _make_mirror(rng, page_days),
        "url_day_writes": _make_writes(rng),
        "url_day_dump": _make_dump(rng, page_days),
        "share_requests": requests,
        "share_responses": _make_responses(rng, requests),
        "share_service": _make_replies(rng),
        "campaigns": make_campaign_rows(*CAMPAIGNS),
        "campaigns_revised": make_campaign_rows(*REVISED_CAMPAIGNS),
    }


def save(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(
            data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(data_dir)


def _make_tags(rng: random.Random, url_index: int) -> list | None:
    if rng.random() < 0.12:
        return rng.choice([None, [], [None]])
    base_tags = (
        [f"story:{url_index // 2}", f"story:{(url_index + 1) // 2}"]
        if url_index % 13
        else []
    )
    base_tags += (
        [CHANNELS[url_index // 4 % 4]] if url_index % 4 == 0 or url_index > 20 else []
    )
    return [
        *base_tags,
        *rng.choices(TOPICS, k=rng.randrange(3)),
        *rng.choices(RARE_TAGS, k=rng.random() < 0.2),
    ]


def _make_map(rng: random.Random, keys: list[str], values: list) -> dict | None:
    return (
        None
        if rng.random() < 0.2
        else {key: rng.choice(values) for key in rng.sample(keys, rng.randrange(3))}
    )


def _make_counts(rng: random.Random) -> dict | None:
    return _make_map(
        rng, ["gp_shares", "comments", "Comments"], [None, 0, 3, 8, 20, 2**40]
    )


def _make_page_days(rng: random.Random) -> list[dict]:
    revenue_keys = [
        "display",
        "cpm_house",
        "cp_",
        "cp_phones",
        "cp_moved",
        "cp_gone",
        "cp_unseen",
        "cp_free",
        "CP_tools",
    ]
    rows = [
        page(
            url,
            _make_tags(rng, url_index),
            rng.choice([None, -1, 0, 1, 2, 2, 5, 17, 40, 40, 900]),
            date,
            pif=rng.choice([None, 0.0, 0.25, 1.0, 1.0, 1.0, 1.5]),
            revs=_make_map(rng, revenue_keys, [None, -0.5, 0.0, 0.25, 3.0]),
            rev=rng.choice([None, 0.0, 0.25, 3.0, 250_000.0]),
            pic=rng.choice([None, 0.0, 2.0, 40.0]),
            counts=_make_counts(rng),
        )
        for url_index, url in enumerate(URLS)
        for date in DATES
        if rng.random() < 0.8
    ]
    for date in DATES[5:8]:
        rows.append(
            page("hidden", ["format:hidden"], 5, date, pif=0.0, revs={"cp_unseen": 4.0})
        )
        rows.append(page("busiest", ["channel:games"], 2**31 - 1, date, pif=4.0))
    rows += [
        page(f"crowded-{n}", [f"list:{i}" for i in range(70)] + TOPICS)
        for n in range(3)
    ]
    rows += [page(f"plain-{n}", ["channel:android"], n * n) for n in range(25)]
    rng.shuffle(rows)
    return rows


def _make_mirror(rng: random.Random, page_days: list[dict]) -> list[dict]:
    def choose_overrides(row: dict) -> dict:
        equivalent = {
            "tags": [*reversed(row["tags"] or [])],
            "revs": {**(row["revs"] or {}), "none": None},
        }
        conflicting = {"tags": ["other"], "pi": None, "counts": _make_counts(rng)}
        return rng.choice(
            [
                {},
                equivalent,
                conflicting,
                {"rev": 9.0},
                {"revs": {"old": 1.0}},
                {"url": f"{row['url']}/old"},
            ]
        )

    return [row | choose_overrides(row) for row in page_days if rng.random() < 0.4]


def _make_writes(rng: random.Random) -> list[dict]:
    value_factories = {
        "pi": lambda: rng.choice([-1, 0, 3, 70]),
        "pif": lambda: rng.choice([0.0, 0.5, 2.0]),
        "tags": lambda: _make_tags(rng, rng.randrange(len(URLS))),
        "counts": lambda: _make_counts(rng),
    }
    rows = [
        {
            "write_id": write_id,
            "url": (
                FRONT_PAGE
                if write_id % 3 == 0
                else rng.choice([None, "unknown", *URLS[:16]])
            ),
            "date": rng.choice(
                [None, DATES[5], DATES[7], DATES[7], dt.date(2015, 11, 2)]
            ),
            "written_at": dt.datetime(
                2015, 10, rng.choice([8, 10, 10, 13]), rng.choice([0, 23])
            ),
            **{
                name: value_factories[name]()
                for name in rng.sample(sorted(value_factories), rng.randrange(3))
            },
        }
        for write_id in range(150)
    ]
    rows.append(
        {
            **rows[0],
            "write_id": -1,
            "date": DATES[1],
            "pi": None,
            "pif": None,
            "tags": None,
            "counts": {},
        }
    )
    return _add_duplicates(rng, rows)


def _make_dump(rng: random.Random, page_days: list[dict]) -> list[dict]:
    def to_json_line(row: dict) -> str:
        return json.dumps(
            {**row, "note": [1]}, default=str, ensure_ascii=rng.random() < 0.5
        )

    lines = [to_json_line(row) for row in rng.choices(page_days[:40], k=60)]
    lines += [
        to_json_line(page_days[0] | overrides) for overrides in BAD_FIELDS
    ] + BAD_LINES
    rng.shuffle(lines)
    return [{"line_no": 2 * i, "line": line} for i, line in enumerate(lines)]


def _make_requests(rng: random.Random) -> list[dict]:
    # Cluster requests around two midnights and the daylight saving time gap in south-east Australia.
    base_times = [
        dt.datetime(2015, 10, 4, 2),
        dt.datetime(2015, 10, 8),
        dt.datetime(2015, 10, 11),
    ]
    return [
        {
            "request_id": request_id,
            "url": (
                FRONT_PAGE
                if request_id % 3 == 0
                else rng.choice(["unknown", *URLS[:30]])
            ),
            "sent_at": rng.choice(base_times)
            + dt.timedelta(minutes=5 * rng.randint(-12, 12), seconds=-4),
        }
        for request_id in rng.sample(range(1000), 200)
    ]


def _make_responses(rng: random.Random, requests: list[dict]) -> list[dict]:
    answered_requests = [*requests[:180], {**requests[0], "request_id": -5}]
    counts = [0, 7, "12.0", 4.75, "1.2e3", -3.5, 2**40, "1e19", '1,"more":1,"more":2']
    rows = [
        {
            "request_id": request["request_id"],
            "url": request["url"],
            "received_at": request["sent_at"]
            + dt.timedelta(seconds=rng.choice([-1, 0, 0.0019, 4, 10, 10.000001, 99])),
            "http_status": rng.choice([None, 199, 200, 200, 200, 200, 299, 300, 500]),
            "body": (
                rng.choice(BAD_BODIES)
                if rng.random() < 0.3
                else answer(rng.choice(counts))
            ),
        }
        for request in answered_requests
    ]
    return _add_duplicates(rng, rows)


def _make_replies(rng: random.Random) -> list[dict]:
    return [
        {
            "url": url,
            "run_no": run_no,
            "delay_ms": rng.choice([None, 0, 80, 80, 10_000, 10_000, 10_001]),
            "http_status": rng.choice([None, 200, 200, 200, 299, 500]),
            "body": (
                rng.choice(BAD_BODIES)
                if rng.random() < 0.2
                else answer(rng.choice([0, 7, 4.75, 2**40]))
            ),
        }
        for url in ["unknown", *URLS[:-3]]
        for run_no in (1, 2)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
