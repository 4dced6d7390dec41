"""Generate a small synthetic market dataset with a high proportion of edge cases.

Ticks fall in short windows around several midnights. The data is skewed: one asset has about a third of
the ticks. Timestamps align to whole seconds often enough to hit every boundary exactly. The malformed
payloads are intentional.
"""

import json
import math
import random
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import (
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    Tick,
    make_archive_table,
    at,
    table,
)

PRIMARY_PAIR = ("ORBX", "PEGX")
ASSET_PAIRS = [
    *(
        (base, "PEGX")
        for base in (
            "007",
            "7",
            "orbx",
            " a/b.$ ",
            'q"\\',
            "\uff3a",
            "\U0001d518",
            "L" * 60,
        )
    ),
    ("007", "USX"),
    ("LONE", "NORATE"),
]
CONVERSION_PAIRS = [("PEGX", "LCU"), ("PEGX", "NVQ"), ("USX", "LCU")]
OTHER_RATE_PAIRS = [
    ("ORBX", "LCU"),
    ("ORBX", "PEGX"),
    ("LCU", "PEGX"),
    ("T1", "ORBX"),
    ("T1", "T2"),
    ("T3", "T2"),
    ("ISLE", "SKERRY"),
    ("T3", "T3"),
]

INVALID_VALUES = {
    "base": [None, ""],
    "quote": [None, ""],
    "ts": [None],
    "price": [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 9000.0],
    "market_cap": [None, math.nan, math.inf, 0.0],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"service unavailable",
    b"\xff\xfe{}",
    b"{}",
    b"null",
    b"17",
    b'[{"base": "ORBX"}]',
    b'{"symbol": "ORBXPEGX", "base": "OR',
    b"{'base': 'ORBX'}",
    b'{"base": "ORBX"} {"base": "7"}',
    b'{"Base": "ORBX", "extra": {"base": [1, true]}, "flag": false, "list": []}',
]
EDGE_CASE_FIELDS = [
    {"price": "12.5"},
    {"price": True},
    {"price": 12},
    {"market_cap": "n/a"},
    {"symbol": ""},
    {"last_updated": "2024-02-30T00:00:00Z"},
    {"last_updated": "2024-03-02T00:00:00"},
    {"last_updated": 1709337600},
    {"note": {"price": 1, "text": "x" * 30_000}},
]
MALFORMED_BODIES = [
    "<html>Bad gateway</html>",
    '{"data": [{"symbol": "OR',
    "",
    "{}",
    "[]",
    '{"data": [], "result": null}',
]

_SECOND = timedelta(seconds=1)


def write(folder: Path, seed: int = 11) -> None:
    """Write the six input tables."""
    chance = random.Random(seed)
    archive_days = (-1, 0, 1, 2)
    topic_days = (2, 3, 4)
    tables = {
        "asset_ticks": make_archive_table(
            _generate_asset_feed(chance, archive_days), id_step=997
        ),
        "rate_ticks": make_archive_table(
            _generate_rate_feed(chance, archive_days), id_step=997
        ).drop_columns("market_cap"),
        "asset_records": _records(chance, _generate_asset_feed(chance, topic_days)),
        "rate_records": _records(chance, _generate_rate_feed(chance, topic_days)),
        "listing_responses": _generate_responses(chance, _generate_listing),
        "market_responses": _generate_responses(chance, _generate_snapshot),
    }
    for name, rows in tables.items():
        shuffled = rows.take(chance.sample(range(len(rows)), len(rows)))
        pq.write_table(shuffled, folder / f"{name}.parquet")


def _generate_asset_feed(chance: random.Random, days: Sequence[int]) -> list[Tick]:
    series = [
        _random_walk(chance, PRIMARY_PAIR, days, (0.001, 7.5, 15, 30)),
        *(_random_walk(chance, pair, days) for pair in ASSET_PAIRS),
    ]
    return _simulate_delivery(chance, [tick for ticks in series for tick in ticks])


def _generate_rate_feed(chance: random.Random, days: Sequence[int]) -> list[Tick]:
    series = [
        *(
            _random_walk(chance, pair, days, (1, 29, 30, 60, 60, 60, 90))
            for pair in CONVERSION_PAIRS
        ),
        *(
            _random_walk(chance, pair, days, (60, 60, 300, 301))
            for pair in OTHER_RATE_PAIRS
        ),
    ]
    return _simulate_delivery(chance, [tick for ticks in series for tick in ticks])


def _random_walk(
    chance: random.Random,
    pair: tuple[str, str],
    days: Sequence[int],
    intervals: Sequence[float] = (60, 60, 60, 120, 600),
) -> Iterator[Tick]:
    price = chance.uniform(1, 50)
    supply = chance.uniform(1e3, 1e6)
    frozen_until = at("00:00", days[0] - 1)
    for day in days:
        ts, end = at("23:15", day - 1), at("00:45", day)
        supply *= chance.choice((1, 1, 1.02))
        while ts < end:
            if chance.random() < 0.005:
                frozen_until = ts + timedelta(minutes=15)
            if ts > frozen_until:
                price = round(price * math.exp(chance.gauss(0, 0.006)), 3)
            yield Tick(*pair, ts, price, price * supply)
            ts += chance.choice(intervals) * _SECOND + (
                chance.random() < 0.005
            ) * timedelta(minutes=11)


def _simulate_delivery(chance: random.Random, ticks: list[Tick]) -> list[Tick]:
    """Return ticks in arrival order, injecting duplicates, corrections, late or early arrivals and invalid values."""
    deliveries = []
    for tick in ticks:
        for copy_index in range(chance.choices((1, 2, 4), (80, 15, 5))[0]):
            delay = (
                chance.choices(
                    (0, 2, 45, 599, 600, 5000, 90_000, -20), (5, 70, 15, 2, 2, 2, 2, 2)
                )[0]
                + 60 * copy_index
            )
            delivery = tick._replace(received_at=tick.ts + delay * _SECOND)
            if copy_index and chance.random() < 0.3:
                delivery = delivery._replace(price=round(tick.price * 1.002, 3))
            if chance.random() < 0.06:
                name = chance.choice(list(INVALID_VALUES))
                delivery = delivery._replace(
                    **{name: chance.choice(INVALID_VALUES[name])}
                )
            deliveries.append(delivery)
    return sorted(deliveries, key=lambda delivery: delivery.received_at)


def _records(chance: random.Random, deliveries: list[Tick]) -> pa.Table:
    def make_record(index: int, tick: Tick) -> tuple:
        fields = {name: _json_safe(value) for name, value in tick.fields.items()}
        fields["last_updated"] = tick.ts and _format_timestamp(chance, tick.ts)
        if chance.random() < 0.04:
            fields |= chance.choice(EDGE_CASE_FIELDS)
        entries = chance.sample(list(fields.items()), len(fields))
        value = json.dumps(
            dict(entries),
            ensure_ascii=chance.random() < 0.5,
            indent=chance.choice((None, 1)),
        ).encode()
        key = json.dumps({f"{tick.base}_updated": str(tick.ts)}).encode()
        return (
            3 * index,
            chance.choices((key, None, b"\xff"), (96, 2, 2))[0],
            chance.choice(MALFORMED_PAYLOADS) if chance.random() < 0.04 else value,
            tick.received_at,
        )

    return table(
        (make_record(index, tick) for index, tick in enumerate(deliveries)),
        RECORD_SCHEMA,
    )


def _json_safe(value: object) -> object:
    return "n/a" if isinstance(value, float) and not math.isfinite(value) else value


def _format_timestamp(chance: random.Random, ts: datetime) -> str:
    zone = timezone(timedelta(minutes=chance.choice((0, 0, 330, -480))))
    text = ts.astimezone(zone).isoformat(
        chance.choice("T "), chance.choice(("auto", "milliseconds"))
    )
    return text.replace("+00:00", chance.choice(("Z", "+00:00")))


def _generate_responses(chance: random.Random, generate_body) -> pa.Table:
    rows = []
    for poll in range(90):
        for attempt in range(1, 4):
            fetched_at = at("23:15", 4) + timedelta(
                minutes=poll, milliseconds=4000 * attempt + chance.randrange(999)
            )
            status = chance.choices((200, 429, 503, None), (7, 1, 1, 1))[0]
            body = (
                chance.choice(MALFORMED_BODIES)
                if chance.random() < 0.1
                else json.dumps(generate_body(chance, fetched_at))
            )
            row = (
                10 * poll + attempt,
                poll,
                attempt,
                fetched_at,
                status,
                status and body,
            )
            rows += [row] * chance.choice((1, 1, 1, 2))
            if status == 200:
                break
    return table(rows, RESPONSE_SCHEMA)


def _generate_listing(chance: random.Random, fetched_at: datetime) -> dict:
    cached_at = fetched_at.replace(
        minute=fetched_at.minute // 2 * 2, second=0, microsecond=0
    )

    def make_entry() -> dict | None:
        last_updated = cached_at.isoformat(timespec="milliseconds").replace(
            "+00:00", "Z"
        )
        valid_entry = {
            "price": chance.uniform(1, 50),
            "market_cap": chance.randrange(10**12),
            "last_updated": last_updated,
        }
        return (
            valid_entry | chance.choice(EDGE_CASE_FIELDS)
            if chance.random() < 0.2
            else valid_entry
        )

    def make_quotes() -> dict | None:
        choices = (
            {"PEGX": make_entry()},
            {"USX": make_entry(), "PEGX": make_entry()},
            {"": make_entry()},
            {"PEGX": None},
            {},
            None,
        )
        return chance.choices(choices, (10, 4, 1, 1, 1, 1))[0]

    symbols = [PRIMARY_PAIR[0], *(base for base, _ in ASSET_PAIRS), "", None]
    return {
        "status": {"error_code": 0},
        "data": [{"symbol": symbol, "quote": make_quotes()} for symbol in symbols]
        + [None],
    }


def _generate_snapshot(chance: random.Random, _: datetime) -> dict:
    def make_entry(base: str, quote: str) -> dict:
        price = chance.uniform(1, 50)
        last_price = chance.choices(
            (f"{price:.10f}", price, "2.0005", "2.0015", "1e2", "-", "", "NaN", None),
            (12, *[1] * 8),
        )
        stats = {
            "bidPrice": f"{price * 0.999:.4f}",
            "askPrice": f"{price * 1.002:.4f}",
            "lastPrice": last_price[0],
        }
        stats |= chance.choices(
            ({}, {"bidPrice": "-"}, {"askPrice": "0.5"}, {"bidPrice": "0"}),
            (17, 1, 1, 1),
        )[0]
        entry = {
            "symbol": base + quote,
            "baseAsset": base,
            "quoteAsset": quote,
            "stats": stats,
        }
        return (
            entry
            | chance.choices(
                ({}, {"stats": None}, {"baseAsset": ""}, {"quoteAsset": None}),
                (17, 1, 1, 1),
            )[0]
        )

    return {
        "result": {
            "symbols": {
                "".join(pair): make_entry(*pair)
                for pair in CONVERSION_PAIRS + OTHER_RATE_PAIRS
            }
        },
        "success": True,
    }
