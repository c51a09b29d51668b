"""Small synthetic test datasets with a high concentration of edge cases.

Ticks are skewed toward one hot symbol, with many sharing a timestamp. The data includes null, non-finite, zero and
negative values, duplicate and late-arriving rows, and deliberately malformed text.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, timestamp_at, bar_rows, random_walk
from tickloom.plans.dashboard import DEFAULT_SYMBOL
from tickloom.schemas import BAR_VALUES, COLLECTOR_HEADER, RUN_METRICS, TICK_VALUES

BUSY = DEFAULT_SYMBOL.upper()

_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
_TICK_COUNTS = {
    BUSY: 420,
    BUSY.lower(): 4,
    f"{BUSY} ": 3,
    "AA": 70,
    "AA.B": 31,
    "FLAT": 45,
    "ÜBER": 29,
    "ONE": 1,
}
_BAR_COUNTS = {BUSY: 150, "AA": 48, "FLAT": 42, "ÜBER": 29, "ONE": 1}
_TICK_INTERVALS = [
    timedelta(seconds=s)
    for s in (
        0,
        0.000001,
        1,
        1,
        30,
        60,
        60,
        60,
        300,
        600,
        600.000001,
        3600,
        7200,
        40_000,
    )
]

_EXTREME_NUMBERS = (1.7e308, -1.7e308, 1e160, 5e-324)
_EXTREME_TIMES = (timestamp_at(days=-50_000), timestamp_at(days=100_000))
_EXTREME_SYMBOLS = {"AA": "", "FLAT": "../a\0'\\\n/", "AA.B": "L" * 5_000}

_RESPONSE_BODIES = [
    *(
        "{}",
        ' {"c": 5}\n',
        '{"c":null,"o":"7","h":"n/a","l":true,"v":[1]}',
        '{"C":3,"x":{"c":4},"c":1e2}',
        '{"c":-2}',
    ),
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        '[{"c":1}]',
        "7",
        '{"c":1',
        '{"c":1} x',
        "{}{}",
        "{},{}",
        '{"c":1}]',
        "{'c':1}",
    ),
]
_CSV_LINES = [
    *(
        "2025-03-09 02:30:00,x,1.5,1,2,1,10",
        "2025-03-09T02:30:00.5,x, 2 ,+1.,.5,1e2,-0",
        "",
        " ",
        "a,b",
    ),
    *(
        "2025-03-10 09:00:00,x,n/a,NaN,inf,$1,1e999",
        "2025-03-10 09:00:00,x,7,0x1,1d,1_0,",
        "2025-03-10,x,1,1,1,1,1",
    ),
    *(
        "2025-02-30 09:00:00,x,1,1,1,1,1",
        "2025-03-10 24:00:00,x,1,1,1,1,1",
        "2025-03-10 09:00:00Z,x,1,1,1,1,1",
    ),
    *(
        "2025-03-10 09:00:00.1234567,x,1,1,1,1,1",
        "2025-03-10 09:00:00,x,1,1,1,1,1,1",
        ",".join(COLLECTOR_HEADER),
    ),
]


def write_edge_case_data(output_dir: Path) -> None:
    """Write all edge-case datasets to ``output_dir`` as Parquet files."""
    rng = random.Random(7)
    ticks, files = _generate_ticks(rng), _files()
    datasets = {
        "listings": [
            {"symbol": symbol, "company_name": name}
            for symbol, name in {
                BUSY: " Büsy & Co ",
                "AA": None,
                "FLAT": "",
                "UNQUOTED": "Quiet",
            }.items()
        ],
        "ticks": ticks,
        "tick_messages": _generate_messages(rng, ticks),
        "quote_polls": _generate_polls(rng),
        "daily_bars": _generate_bars(rng, _BAR_COUNTS, first_day=0),
        "bar_updates": _generate_bars(
            rng, {BUSY: 40, "AA": 4, "ÜBER": 6, "NEW": 36, "FLAT": 9}, first_day=35
        ),
        "data_files": files,
        "processed_files": [
            {"path": path}
            for path in (
                "raw/aa_update_9.csv",
                "raw/aa_update_9.csv",
                "RAW/FLAT_A.CSV",
                "raw/gone_1.csv",
            )
        ],
        "prediction_log": _generate_forecasts(rng, ticks),
        "metrics_log": _generate_log_entries(
            rng, ticks, ("mse", "r2", "prediction_accuracy")
        ),
        "training_log": _generate_log_entries(rng, ticks, RUN_METRICS),
    }
    for name, rows in datasets.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def write_extreme_data(output_dir: Path) -> None:
    """Write the edge-case datasets with pathological symbols and some values near the limits of their types."""
    write_edge_case_data(output_dir)
    rng = random.Random(8)

    def inject_extreme(column: str, value: object) -> object:
        if column == "symbol":
            return _EXTREME_SYMBOLS.get(value, value)
        if column.endswith("_id"):
            return value - 2**61 if value < 50 else value + 2**61
        choices = {float: _EXTREME_NUMBERS, datetime: _EXTREME_TIMES}.get(type(value))
        return (
            rng.choice(choices)
            if choices and column != "appended_at" and rng.random() < 0.02
            else value
        )

    for file in sorted(output_dir.iterdir()):
        rows = [
            {column: inject_extreme(column, value) for column, value in row.items()}
            for row in pq.read_table(file).to_pylist()
        ]
        pq.write_table(make_arrow_table(file.stem, rows), file)


def _inject_anomalies(
    rng: random.Random, rows: list[dict], columns: tuple[str, ...], anomaly_rate: float
) -> list[dict]:
    """Add duplicate rows and edge-case values, then sort by simulated arrival time so that some rows arrive late."""
    rows = rows + rng.sample(rows, len(rows) // 15)
    rows = [
        row
        | {
            column: rng.choice(_EDGE_CASE_NUMBERS)
            for column in columns
            if rng.random() < anomaly_rate
        }
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: row["ts"]
        + timedelta(hours=rng.choice([0] * 20 + [0.5, 1, 40])),
    )


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for seed, (symbol, count) in enumerate(_TICK_COUNTS.items()):
        ts = timestamp_at(days=seed)
        for index, price in enumerate(
            [0.1] * count
            if symbol == "FLAT"
            else random_walk(count, seed, deviation=0.005)
        ):
            ts += timedelta() if 100 < index < 250 else rng.choice(_TICK_INTERVALS)
            price *= 10 if index == 60 else 1
            values = (
                price,
                100.0,
                price + 1,
                price - 1,
                0.0 if symbol == "AA.B" else rng.randrange(500) * 1.5,
            )
            rows.append({"symbol": symbol, "ts": ts, **dict(zip(TICK_VALUES, values))})
    boundary_times = (
        "03-07T14:29:59.999999",
        "03-07T14:30",
        "03-07T21:00",
        "03-07T21:00:00.000001",
    )
    boundary_times += ("03-10T13:30", "03-09T10:30")
    rows += [
        {
            "symbol": "EDGE",
            "ts": datetime.fromisoformat(f"2025-{boundary}Z"),
            "current_price": 3.0,
        }
        for boundary in boundary_times
    ]
    return _inject_anomalies(
        rng, [*rows, {"symbol": "UNPRICED", "ts": timestamp_at()}], TICK_VALUES, 0.03
    )


def _generate_bars(
    rng: random.Random, counts: dict[str, int], first_day: int
) -> list[dict]:
    rows = []
    for seed, (symbol, count) in enumerate(counts.items(), first_day):
        bars = bar_rows(symbol, random_walk(count, seed), seed, first_day)
        if symbol == "FLAT":
            bars = [bar | dict.fromkeys(BAR_VALUES, 0.1) for bar in bars]
        rows += [bar for bar in bars if bar["ts"].day not in (13, 14, seed + 20)]
    return _inject_anomalies(rng, rows, BAR_VALUES, 0.01)


def _generate_messages(rng: random.Random, ticks: list[dict]) -> list[dict]:
    def make_payload(tick: dict, **overrides: object) -> str:
        timestamp = tick["ts"].replace(tzinfo=None).isoformat()
        fields = {
            "timestamp": timestamp,
            "symbol": tick["symbol"],
            "current_price": rng.randrange(1, 900) / 4,
            "low": 1,
        }
        return json.dumps(fields | overrides)

    new_ticks = [
        {
            "symbol": rng.choice([BUSY, "aa", "FRESH"]),
            "ts": timestamp_at(days=30, seconds=n % 20),
        }
        for n in range(45)
    ]
    payloads = [
        make_payload(tick, open="1.5", high=None)
        for tick in rng.sample(ticks, 30) + new_ticks
    ]
    payloads += [
        make_payload(new_ticks[0], symbol=symbol)
        for symbol in ("", None, 7, ["AA"], 'q"é\n')
    ]
    payloads += [
        make_payload(new_ticks[1], current_price=price)
        for price in (0, -1, "5", None, True)
    ]
    timestamps = (
        "2025-02-30T10:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z",
        "",
        5,
    )
    payloads += [
        make_payload(new_ticks[2], timestamp=timestamp) for timestamp in timestamps
    ] + _RESPONSE_BODIES
    rng.shuffle(payloads)
    rows = [
        {"message_id": n, "appended_at": timestamp_at(hours=n), "payload": text}
        for n, text in enumerate(payloads)
    ]
    return rows + rng.sample(rows, 25)


def _generate_polls(rng: random.Random) -> list[dict]:
    valid_bodies = [
        json.dumps({"c": price, "o": 100, "h": 101.5, "l": 9e1})
        for price in random_walk(90, deviation=0.02)
    ]
    statuses = [200] * len(_RESPONSE_BODIES) + rng.choices(
        [200, 429, 502, None], [6, 2, 1, 1], k=len(valid_bodies)
    )
    return [
        {
            "symbol": rng.choice([BUSY, BUSY, BUSY, "AA", "FLAT", "NEW"]),
            "polled_at": timestamp_at(days=40, hours=rng.randrange(12)),
            "http_status": status,
            "body": body,
        }
        for body, status in zip(_RESPONSE_BODIES + valid_bodies, statuses)
    ]


def _files() -> list[dict]:
    def make_csv(header: str, line_sep: str = "\n") -> str:
        return line_sep.join([header, *_CSV_LINES])

    collector_header = ",".join(COLLECTOR_HEADER)
    contents = {
        f"raw/{BUSY.lower()}_stock_data.csv": "\n".join(
            [collector_header, *_CSV_LINES * 300]
        )
        + "\n",
        "raw/aa_stock_data.csv": make_csv(
            "timestamp, symbol ,close,open,high,low,volume", "\r\n"
        )
        + "\r\n",
        "raw/AA_stock_data.csv": make_csv(
            "Timestamp,Symbol,Close,Open,High,Low,Volume"
        ),
        "raw/aa_update_10.csv": make_csv(
            "timestamp,prev_close_price,close,current_price,open,open_price,open_price"
        ),
        "raw/aa_update_9.csv": make_csv(collector_header),
        "raw/aa.b_stock_data.csv": collector_header,
        "raw/edge_stock_data.csv": make_csv(collector_header, "\r\n"),
        "raw/flat_stock_data.csv": "",
        "raw/flat_a.csv": f"{collector_header}\n{_CSV_LINES[0]}",
        "raw/über_stock_data.csv": None,
        "raw/blank_stock_data.csv": make_csv(""),
        **dict.fromkeys(
            (
                "raw/old/aa_stock_data.csv",
                "raw/_x.csv",
                "raw/aa.csv",
                "raw/aa_1.csv.tmp",
            ),
            make_csv(collector_header),
        ),
        **dict.fromkeys(
            ("models/aa_scaler.bin", "notes", "top_level.csv", "raw/aa_1.CSV")
        ),
    }
    return [
        {
            "path": path,
            "modified_at": timestamp_at(days=n // 3),
            "size_bytes": len(content or "?"),
            "content": content,
        }
        for n, (path, content) in enumerate(contents.items())
    ]


def _generate_forecasts(rng: random.Random, ticks: list[dict]) -> list[dict]:
    rows = []
    for tick in [
        *rng.sample(ticks, 450),
        {"symbol": "UNQUOTED", "ts": timestamp_at(), "current_price": 5.0},
    ]:
        price = tick.get("current_price")
        predicted = (
            price
            if tick["symbol"] == "FLAT" or price is None
            else price * (1 + rng.gauss(0, 0.02))
        )
        delay = timedelta(
            seconds=rng.choice([-1, 0, 0.2, 0.4, 0.5, 3, 3600, 3600.000001])
        )
        rows.append(
            {
                **tick,
                "actual_price": price,
                "predicted_price": predicted,
                "made_at": tick["ts"] + delay,
            }
        )
    return _inject_anomalies(rng, rows, ("actual_price", "predicted_price"), 0.03)


def _generate_log_entries(
    rng: random.Random, ticks: list[dict], metrics: tuple[str, ...]
) -> list[dict]:
    rows = [
        {
            "symbol": tick["symbol"],
            "ts": tick["ts"],
            "samples": 40,
            "model_type": "linear",
            "features": "a,b",
        }
        | {name: round(rng.uniform(-0.4, 1.3), 2) for name in metrics}
        for tick in rng.sample(ticks, 90)
    ]
    return _inject_anomalies(rng, rows, metrics, 0.08)
