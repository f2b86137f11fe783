"""Generate a small data directory full of edge cases that are rare in real data.

Covers trading across midnight, tied values, timestamps exactly on boundaries and duplicate rows. Each dataset is
shuffled and split across several files. All data is synthetic, including the deliberately corrupted text.
"""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from random import Random

from tests.building import (
    ABSENT,
    MICROSECOND,
    MINUTE,
    SECOND,
    make_bar_response,
    at,
    make_bar,
    write_dataset_file,
    message,
    epoch_nanos,
)
from tickloom.sources import datasets

FILES_PER_DATASET = 3
# The last two tickers sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    "acme",
    " ACME ",
    "",
    "ACME.B",
    "ACME-" * 60,
    "É" * 256,
    'Q"\\\n',
    "Ａ",
    "\U0001d400",
]
TICKERS = ["ACME", "ALLDAY"] * 8 + ["BOLT", "THIN", *EDGE_CASE_TICKERS]

EDGE_CASE_MESSAGES = [
    "",
    " ",
    "{}",
    "null",
    "12",
    '"text"',
    "relay busy",
    message()[:-1],
    message()[:60],
    message() + " trailing",
    message() + message(),
    f"[{message()}]",
    message().replace('"', "'"),
    '{"stream": "pulse", "data": "idle"}',
    '{"stream": 5, "data": [1], "up": true, "data.x": 1.5}',
    '{"stream": "5", "data": null}',
    json.dumps({"stream": "T.ACME", "data": json.dumps(json.loads(message())["data"])}),
    json.dumps({"data": json.loads(message())["data"], "loop": "3"}, indent=1),
    message().replace("T.ACME", "T.\\u0041CME"),
    message(note="cross authorized\nby desk"),
    message(note="Authorized"),
]
EDGE_CASE_VALUES = {
    "T": [ABSENT, None, 12, "12", True],
    "p": [ABSENT, None, "70.5", "n/a", "", "NaN", "1e999", "7d", 0, -1, 7100, 70],
    "x": [ABSENT, None, "4", 4.0, "D", 2**31],
    "s": [ABSENT, None, "100", "1,200", 0, -100, 2**31 - 1, 2**31],
    "t": [
        ABSENT,
        None,
        "pending",
        1734620405118,
        1.5e18,
        2**63,
        str(epoch_nanos(at(19))),
    ],
    "i": [ABSENT, None, 7],
    "c": [ABSENT, None, [], [52, 52, 61], [52, None], [1.5], 52, "[52]", [[52]]],
    "ev": [ABSENT, "Q", "t"],
}


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp, usually on a coarse grid so that ties and exact one-minute gaps are common."""
    base_time = rng.choice([at(18, 15), at(19), at(19, 15), at(20), at(20, 15)])
    return (
        base_time
        + rng.randint(-150, 150) * 20 * SECOND
        + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    )


def _random_trade(rng: Random) -> tuple:
    price = rng.choice([66.5, 70.0, 70.01, 71.26, 73.5, 80.0])
    size = rng.choice([1, 100, 100, 500])
    return rng.choice(TICKERS), price, rng.randint(1, 3), size, _random_timestamp(rng)


def _random_message(rng: Random, trade: tuple) -> str:
    ticker, price, exchange, size, time = trade
    data = {
        "T": ticker,
        "p": price,
        "x": exchange,
        "s": size,
        "t": epoch_nanos(time) + rng.choice([0, 999]),
    }
    return message(**data, i=str(rng.randint(1, 2)))


def _generate_messages(rng: Random, trades: list[tuple]) -> list[str]:
    edge_cases = [
        message(**{key: value})
        for key, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    texts = [
        *(_random_message(rng, trade) for trade in trades),
        *edge_cases,
        *EDGE_CASE_MESSAGES,
    ]
    return rng.sample(texts, len(texts))


def _generate_topic_records(rng: Random, trades: list[tuple]) -> list[tuple]:
    invalid_utf8 = message(T="#").encode().replace(b"#", b"\xff")
    payloads = [
        text.encode() for text in _generate_messages(rng, trades + trades[:40])
    ] + [b"\x80\xbf", invalid_utf8]
    offsets = {("a", 0): 0, ("a", 1): 2**31 - 5000, ("b", 0): 16_380}
    rows = [
        ("null_last", 0, 1, at(19), None),
        ("null_last", 0, 0, at(20), b"x"),
        ("empty_last", 1, 9, at(19), b""),
    ]
    for payload in payloads:
        topic_partition = rng.choice(list(offsets))
        offsets[topic_partition] += rng.choice([1] * 30 + [2, 50_000])
        rows.append(
            (
                *topic_partition,
                offsets[topic_partition],
                _random_timestamp(rng),
                payload,
            )
        )
    return rows


def _generate_documents(rng: Random, trades: list[tuple]) -> list[tuple]:
    edge_cases = [
        ("ACME", None, None, None, at(19)),
        ("ACME", 70.0, None, 5, at(19)),
        ("ACME", 70.0, 5, None, at(19)),
        ("ACME", None, 4, 200, at(19, 15)),
        ("ACME", 0.0, 1, -5, at(19)),
        ("ONCE", 1.5, 1, 1, at(2, 12)),
        ("ACME", 70.0, 1, 2**31 - 1, datetime(2300, 1, 1, tzinfo=UTC)),
    ]
    rows = trades + edge_cases + rng.sample(trades, 30) + edge_cases[:2]
    return [(10**10 + i, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]


def _generate_feed(rng: Random) -> tuple[list[tuple], list[tuple]]:
    streams = [
        ["T.ACME", "T.ACME", None, "5"],
        None,
        [],
        ["T.acme", "T.", "T.B", "Q.ACME", "T." + "É" * 256],
    ]
    sessions = [
        (i, at(19, 23, 59, 45), topic, streams[i % 4])
        for i, topic in enumerate("aabab")
    ]
    sessions += [
        (5, at(19, 23, 59, 45), "", ["T.ALLDAY"]),
        (6, at(19, 23, 59, 45), "ü/=%", None),
    ]
    start_offsets = [-90, -60, -30, -20, -20, 0, 5, 29.999999, 30, 60.000001, 100]
    sessions += [
        (9 + i, at(19) + offset * SECOND, "a", ["T.ACME"])
        for i, offset in enumerate(start_offsets)
    ]
    delays = [
        -SECOND,
        SECOND,
        10 * SECOND,
        20 * SECOND,
        30 * SECOND - MICROSECOND,
        30 * SECOND,
    ]
    texts = (
        _generate_messages(rng, [_random_trade(rng) for _ in range(150)])
        + EDGE_CASE_MESSAGES * 4
        + ['{"status": "unauthorized"}']
    )
    frames = [
        (rng.randint(0, 7), i, at(19, 23, 59, 45) + rng.choice(delays), text)
        for i, text in enumerate(texts)
    ]
    return sessions, frames


def _generate_bars(rng: Random) -> list[tuple]:
    session_times = [
        at(day, 14, 30) + minute * MINUTE
        for day in (13, 16, 17, 18, 19, 20)
        for minute in range(0, 390, 5)
    ]
    factors = [{time: rng.gauss(0, 0.002) for time in session_times} for _ in range(2)]
    # Each entry holds a symbol, its bar timestamps and its loadings on the two common factors.
    symbol_specs = [
        ("ACME", session_times, 1, 0),
        ("BOLT", session_times, 1, 1),
        ("CHAIN", session_times, 0, 1),
        ("acme", session_times[:-20], 0, 0),
        ("", session_times[:-78], -1, 0),
        ("THIN", sorted(rng.sample(session_times, 90)), 1, 0),
        ("HALTED", [time for time in session_times if not 16 <= time.hour < 18], 0, 0),
        (
            "ALLDAY",
            [at(17, 22) + minute * MINUTE for minute in range(0, 4500, 7)],
            0,
            0,
        ),
        ("SHORT", [time for time in session_times if time.hour == 15], 0, 0),
    ]
    rows = []
    for symbol, times, *loadings in symbol_specs:
        price = 70.0
        for time in times:
            factor_return = sum(
                loading * factor.get(time, 0)
                for loading, factor in zip(loadings, factors, strict=True)
            )
            price *= 1 + factor_return + rng.gauss(0, 0.0005)
            rows.append(make_bar(symbol, time, round(price, 2), 5, rng.randint(0, 900)))
    rows += [
        (pull, alias, *rest)
        for pull, symbol, *rest in rows
        if symbol == "CHAIN"
        for alias in EDGE_CASE_TICKERS[-2:]
    ]
    for row in rng.sample([row for row in rows if row[1].isascii()], 250):
        for pull_id in rng.sample([1, 2, 6, 7, 8], 3):
            ohlcv = list(row[4:])
            if rng.random() < 0.5:
                index = rng.randrange(5)
                ohlcv[index] = rng.choice(
                    [None, 0, -1]
                    if index == 4
                    else [None, math.nan, 0.0, ohlcv[3] + 0.01]
                )
            rows.append((*make_bar(row[1], row[3], None, pull_id)[:4], *ohlcv))
    rows += [make_bar("FLAT", time, 10.0) for time in session_times[::2]]
    rows += [
        make_bar("SINGLE", at(19, 15), 5.0),
        make_bar("NULL", at(19, 15), None),
        make_bar("NULL", at(20, 15), math.nan),
    ]
    rows += [
        make_bar("TIED", at(day, 12), close)
        for day, close in enumerate([8, 10, 10, 5, 9, 10, 5, 20, 10], start=10)
    ]
    return [*rows, make_bar("ACME", datetime(2024, 11, 19, 15, tzinfo=UTC), 60.0)]


def _generate_responses(bars: list[tuple]) -> list[tuple]:
    stored_closes = {
        row[3]: "10.0000" for row in bars if row[1] == "FLAT" and row[3].day == 19
    }
    edge_case_entries = {
        "2024-12-19 15:00:00": {
            "1. open": "1e1",
            "2. high": "-",
            "3. low": None,
            "4. close": 3,
            "5. volume": "1.0",
        },
        "2024-12-19 15:01:00": {"4. close": "inf", "5. volume": str(2**40)},
        "2024-12-19 15:02:00": None,
        "2024-12-19 15:03:00": {},
        "2024-02-30 15:00:00": {},
        "2024-12-19 --:--:--": {},
        "2024-12-19": {},
    }
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"Note": "used up"}',
        make_bar_response({}),
        make_bar_response(stored_closes)[:-9],
        '{"Time Series (1min)": 1}',
    ]
    return [
        (
            101,
            "FLAT",
            at(22),
            make_bar_response(
                stored_closes | {at(19, 14, 30): "10.5", at(22, 15): "11"}
            ),
        ),
        (
            102,
            "FLAT",
            at(20),
            make_bar_response({at(19, 14, 40): "12", at(22, 15): None}),
        ),
        (
            103,
            "SINGLE",
            make_bar("SINGLE", at(19), None)[2],
            make_bar_response({at(19, 15): "6"}),
        ),
        (104, "NEW", at(22), json.dumps({"Time Series (1min)": edge_case_entries})),
        *[(200 + i, "FLAT", at(23), body) for i, body in enumerate(invalid_bodies)],
    ]


def _generate_probes(rng: Random) -> tuple[list[tuple], list[tuple]]:
    delays = [
        -MICROSECOND,
        0 * SECOND,
        5 * SECOND,
        30 * SECOND,
        30 * SECOND + MICROSECOND,
    ]
    sends = []
    reads = [(99, "other", 0, 0, "stray", at(19))]
    for i in range(100):
        sends.append((0, i, "healthy", f"ping {i}", at(18) + i * SECOND, 0, i))
        reads.append((0, "healthy", 0, i, f"ping {i}", at(18, 0, 2)))
    for run_id in range(1, 5):
        for i in range(rng.choice([60, 100])):
            text = f"ping {i % 40}"
            sent_at = at(19, 23, 59) + i * SECOND
            partition_offset = rng.randint(0, 1), rng.randint(0, 150)
            sends.append(
                (
                    run_id,
                    i,
                    "check",
                    text,
                    sent_at,
                    *[rng.choice([value] * 9 + [None]) for value in partition_offset],
                )
            )
            for _ in range(rng.randint(0, 2) if run_id < 4 else 0):
                received_text = rng.choice([text, text, None, "garbled"])
                reads.append(
                    (
                        rng.choice([run_id, run_id, 1]),
                        "check",
                        *partition_offset,
                        received_text,
                        sent_at + rng.choice(delays),
                    )
                )
    return sends, reads


def write_edge_case_data(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    trades = [_random_trade(rng) for _ in range(1200)]
    sessions, frames = _generate_feed(rng)
    sends, reads = _generate_probes(rng)
    bars = _generate_bars(rng)
    unique_datasets = [
        (datasets.FEED_SESSIONS, sessions),
        (datasets.INDEXED_TRADES, _generate_documents(rng, trades[:900])),
    ]
    datasets_allowing_duplicates = [
        (datasets.FEED_MESSAGES, frames),
        (datasets.TOPIC_RECORDS, _generate_topic_records(rng, trades[500:])),
        (datasets.MINUTE_BARS, bars),
        (datasets.BAR_RESPONSES, _generate_responses(bars)),
        (datasets.PROBE_SENDS, sends),
        (datasets.PROBE_READS, reads),
    ]
    for dataset, rows in unique_datasets + [
        (dataset, rows + rows[::7]) for dataset, rows in datasets_allowing_duplicates
    ]:
        rng.shuffle(rows)
        for part in range(FILES_PER_DATASET):
            write_dataset_file(data_dir, dataset, rows[part::FILES_PER_DATASET])
    return str(data_dir)
