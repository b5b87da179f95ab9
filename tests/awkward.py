"""A small export of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.rows import (
    article,
    at,
    article_payload,
    trade_frame,
    news_response,
    trade_payload,
    trade,
)

SYMBOLS = ["HOT"] * 5 + ["AB", "AB", "CD", "CD", "ab", "AB ", "A/B=%", "Ü.B"]
# Around market open and close, midnight, the daylight saving transition and the default run times.
BASE_TIMESTAMPS = [
    "2025-03-03 14:30",
    "2025-03-04 14:30",
    "2025-03-05 14:30",
    "2025-03-06 14:30",
    "2025-03-07 21:00",
    "2025-03-09 07:00",
    "2025-03-10 13:30",
    "2025-03-11 00:00",
    "2025-03-11 20:00",
    "2025-03-12 16:00",
    "2025-03-12 17:30",
]
JITTER = [
    timedelta(microseconds=n)
    for n in (0, 0, 0, 0, 1, -1, 1000, -1000, 500_000, 31_000_000)
]
DELAYS = [
    timedelta(minutes=n) for n in (0, 0, 1, 1, 1, 1, 5, 10, -200, 120, 121, 2880, 3000)
]
HEADLINES = [
    "Merger talks",
    " merger\tTALKS\n",
    "Ünïcode 📈 rally",
    " ",
    "Profit warning",
    "Новости рынка",
]
CONDITIONS = [None, [], ["1"], ["1", "12", "1"], [None], ["", None, "a", "A"]]

MALFORMED_FRAMES = [
    "",
    "null",
    "[]",
    '"trade"',
    '{"type":"ping"}',
    '{"type":"ping"} trailing',
    '{"type":"ping"}\n{"type":"ping"}',
    '{"type":"trade"}',
    '{"type":"trade","data":null}',
    '{"type":"trade","data":{"s":"AB"}}',
    '{"type":"trade","data":[]}',
    '{"type":"trade","data":[{"s":"AB","p":1',
    "{'type':'trade','data':[]}",
    ' {\n"type":"trade",\n"data":[null,7,"x",[1],{}]} ',
]
BAD_TRADE_FIELDS = [
    *[{"s": value} for value in ("", None, 7, "ELEVENCHARS", "UNTRACKED")],
    *[
        {"p": value}
        for value in (
            None,
            "n/a",
            "NaN",
            "1.5",
            "1.5d",
            True,
            [1],
            1e8,
            99999999.99995,
            1.00005,
        )
    ],
    *[{"v": value} for value in ("", "Infinity", "2e3", 0, -1.00005, 1e14)],
    *[
        {"t": value}
        for value in (None, 0, "1741000000000", 1741000000000.5, 10**18, -5, 1)
    ],
    *[{"c": value} for value in CONDITIONS],
]
BAD_ARTICLE_FIELDS = [
    *[{"id": value} for value in (None, 0, "5", 5.5, True)],
    *[{"headline": value} for value in (None, "", " ", 5)],
    *[{"datetime": value} for value in (None, 0, "1741000000", -5)],
    *[{"source": "é" * length} for length in (100, 101)],
    *[{"category": "c" * length} for length in (50, 51)],
    {"summary": None, "url": None},
    {"summary": "edited\nsummary", "extra": {"nested": [1, None, 2.5]}, "Extra": False},
]


def _time(rng: random.Random) -> datetime:
    minutes = rng.choice([5 * rng.randint(-4, 16), rng.randint(-20, 80)])
    return (
        at(rng.choice(BASE_TIMESTAMPS))
        + timedelta(minutes=minutes)
        + rng.choice(JITTER)
    )


def _trades(rng: random.Random) -> list[dict]:
    trades_by_key = {}
    for trade_id in rng.sample(range(-(10**6), 10**6), 3000):
        timestamp, symbol = _time(rng), rng.choice(SYMBOLS)
        price = (
            rng.choice([0, -3, 900])
            if rng.random() < 0.02
            else rng.randint(3170, 3230) / 100
        )
        volume = rng.choice([0, -10, 10, 10, 0.0001, 7.5, 100, 100, 250, 40_000])
        ingested_at = timestamp + rng.choice(DELAYS)
        conditions = rng.choice(CONDITIONS)
        trades_by_key[symbol, timestamp, price, volume] = trade(
            trade_id, symbol, timestamp, price, volume, ingested_at, conditions
        )
    regular_timestamps = [
        at("2025-03-04 14:10") + timedelta(minutes=5 * step) for step in range(20)
    ]
    return [
        *trades_by_key.values(),
        *[
            trade(2**62 + n, "FLAT", timestamp, 5, 1)
            for n, timestamp in enumerate(regular_timestamps)
        ],
        trade(
            -(2**62), "HUGE", "2025-03-04 14:31", "99999999.9999", "99999999999999.9999"
        ),
        trade(-(2**61), "HUGE", "2025-03-04 14:32", "0.0001", "99999999999999.9998"),
        trade(10**7, "NET", "2025-03-04 14:31", "99999999", "1000.0001"),
        trade(10**7 + 1, "NET", "2025-03-04 14:32", "1", "-1000"),
        trade(10**7 + 2, "NIL", "2025-03-04 14:32", "0", "0"),
    ]


def _generate_news(rng: random.Random) -> list[dict]:
    related_symbols = [" AB , CD,,AB", "HOT", "", None, "OTHER,ab", "CD"]
    edge_case_json = [
        None,
        "{broken",
        "[1]",
        '{"a": 1, "a": "last", "A": [], "b.c": {}, "": 1e3, "d": true}',
    ]
    rows = []
    for i in range(200):
        published_at = _time(rng)
        related_json = json.dumps({"related": rng.choice(related_symbols)})
        rows.append(
            article(
                i - 50,
                rng.choice([*SYMBOLS, "QUIET"]),
                published_at,
                rng.choice(HEADLINES),
                published_at + rng.choice(DELAYS),
                article_id=i * 37 % 211,
                summary=rng.choice([None, "", "some words"]),
                source=rng.choice([None, "", "wire", "Wire"]),
                category=rng.choice([None, "", "company", "legal"]),
                raw_json=rng.choice([*edge_case_json, *[related_json] * 8]),
            )
        )
    return rows + [
        article(900 + n, symbol, "2025-03-04 14:30")
        for n, symbol in enumerate(["HUGE", "NET", "NIL"])
    ]


def _generate_frames(rng: random.Random, trades: list[dict]) -> list[dict]:
    def to_payload(row: dict) -> dict:
        return trade_payload(
            row["symbol"],
            row["trade_timestamp"],
            float(row["price"]),
            float(row["volume"]),
        )

    rows = []
    for seq in range(120):
        received_at = at("2025-03-11 21:00") + timedelta(seconds=150 * (seq // 2 * 2))
        new_payloads = [
            trade_payload(
                rng.choice(SYMBOLS),
                received_at - rng.choice(DELAYS),
                rng.choice([10, 10.00001, 11]),
                rng.choice([1, 2]),
                c=[str(seq)],
            )
            for _ in range(6)
        ]
        bad_payload = new_payloads[0] | BAD_TRADE_FIELDS[seq % len(BAD_TRADE_FIELDS)]
        rows.append(
            trade_frame(
                (seq - 20) * 2**50,
                received_at,
                *new_payloads,
                bad_payload,
                to_payload(rng.choice(trades)),
            )
        )
    base_frame = rows[50]
    return rows + [
        trade_frame(base_frame["seq"] + n, base_frame["received_at"], text=text)
        for n, text in enumerate(MALFORMED_FRAMES, 1)
    ]


def _generate_article_payload(rng: random.Random) -> dict:
    payload = article_payload(
        rng.randrange(180, 260), rng.choice(HEADLINES), _time(rng)
    )
    return payload | (rng.choice(BAD_ARTICLE_FIELDS) if rng.random() < 0.4 else {})


def _generate_responses(rng: random.Random) -> list[dict]:
    poll_times = [
        "2025-03-11 23:00",
        "2025-03-11 23:30",
        "2025-03-12 00:00",
        "2025-03-12 17:30",
    ]
    symbols = [*SYMBOLS, "", "ELEVENCHARS", "..", "007"]
    malformed_bodies = [
        "",
        "[]",
        "[{",
        '{"error": "limit"}',
        "[] []",
        "[null, 3, [1]]",
        '"[]"',
    ]
    rows = [
        news_response(
            seq,
            rng.choice(poll_times),
            rng.choice(symbols),
            *[_generate_article_payload(rng) for _ in range(7)],
        )
        for seq in range(60)
    ]
    return rows + [
        news_response(100 + n, poll_times[0], "AB", text=text)
        for n, text in enumerate(malformed_bodies)
    ]


def _generate_trade_archive(rng: random.Random, trades: list[dict]) -> list[dict]:
    overrides = [
        *[{}] * 10,
        *[
            {"price": value}
            for value in (1.00005, 1.0001, -1.00005, 1e8, float("nan"), float("inf"))
        ],
        *[{"volume": value} for value in (1e14, 2.00004, 2.0)],
        *[{"symbol": value} for value in ("", "ELEVENCHARS")],
    ]
    rows = []
    for trade_id in rng.sample(range(-5000, 5000), 1500):
        row = rng.choice(trades[:500])
        amounts = {"price": float(row["price"]), "volume": float(row["volume"])}
        flushed_at = row["trade_timestamp"] + rng.choice(DELAYS)
        rows.append(
            row
            | amounts
            | {"id": trade_id, "flushed_at": flushed_at}
            | rng.choice(overrides)
        )
    return rows


def _generate_news_archive(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(250):
        symbol = rng.choice([*SYMBOLS, None, "ELEVENCHARS"])
        body = json.dumps(
            _generate_article_payload(rng) | ({"_symbol": symbol} if i % 20 else {})
        )
        rows.append(
            {
                "object_key": f"entry/{rng.random()}",
                "ingest_date": date(2025, 3, rng.randint(3, 4)),
                "symbol": symbol or "UNKNOWN",
                "body": body if i % 30 else body[:-5],
            }
        )
    return rows


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trades = _trades(rng)
    sentiments = ["positive", "neutral", "negative", "POSITIVE", None]
    watchlist_symbols = ["CD", "HOT", " ab", "AB", "CD", "ELEVENCHARS", "Ü.B", "NEVER"]
    return {
        "raw_trades": trades,
        "raw_news": _generate_news(rng),
        "trade_frames": _generate_frames(rng, trades),
        "news_responses": _generate_responses(rng),
        "trade_archive": _generate_trade_archive(rng, trades),
        "news_archive": _generate_news_archive(rng),
        "news_labels": [
            {"article_id": rng.randrange(230), "sentiment": rng.choice(sentiments)}
            for _ in range(250)
        ],
        "watchlist": [
            {"list_order": position, "symbol": symbol}
            for position, symbol in enumerate(watchlist_symbols, 1)
        ],
    }
