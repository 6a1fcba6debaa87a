"""Edge-case rows for every table. All data is synthetic, including the malformed messages."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    at,
    event,
    make_message,
    wire_text,
)

# The last two strings sort differently by UTF-16 code unit than by code point.
TEXTS = [
    "",
    " ",
    "a\nb",
    'it\'s "x"',
    "a\\b",
    "nul\x00",
    "e\u0301",
    "\u00e9",
    "x" * 3000,
    "\uff5e",
    "\U0001f600",
]
ACTIONS = ["view"] * 6 + ["like", "like", "share", "comment", "", "View", "view "]
DURATIONS = [None, 0, -5, 4, 5, 29, 30, 300, 301, 3600, 86400, 2**31 - 1, -(2**31)]

# Events cluster around report and retention boundaries, the Unix epoch, and both DST transitions of the test time zone.
BASE_TIMESTAMPS = [
    "2024-01-30 23:59:59",
    "2024-01-30 22:59:59",
    "2024-01-30 11:59:59",
    "2024-01-29 23:59:59",
    "2024-01-24 00:00:00",
    "2024-01-01 00:00:00",
    "2023-11-05 01:30:00",
    "2023-03-12 02:30:00",
    "1970-01-01 00:00:00",
    "1969-07-20 20:17:00",
]
TIME_OFFSETS_SECS = [
    0,
    0,
    1,
    5,
    59,
    60,
    61,
    65,
    299,
    300,
    301,
    600,
    1799,
    1800,
    1801,
    3600,
]


def write_with_edge_cases(source: Path, target: Path, seed: int = 7) -> None:
    """Copy a dataset, appending edge-case rows to each table."""
    for table, extra_rows in edge_case_rows(seed).items():
        rows = pq.read_table(source / f"{table}.parquet").to_pylist()
        pq.write_table(
            create_arrow_table(rows + extra_rows, TABLE_SCHEMAS[table]),
            target / f"{table}.parquet",
        )


def write_dataset(target: Path, **tables: list) -> str:
    """Write a dataset with the given rows. Omitted tables are written empty."""
    target.mkdir(exist_ok=True)
    for table, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(table, []), columns),
            target / f"{table}.parquet",
        )
    return str(target)


def edge_case_rows(seed: int) -> dict[str, list]:
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    stored = _events(rng, 700, BASE_TIMESTAMPS)
    stored += [
        event(second // 2 - 3620, "burst", event_id=f"b{second}")
        for second in range(90)
    ]
    for row in rng.sample(stored, 60):
        row["event_date"] = rng.choice(
            [date(2024, 1, 30), date(2024, 1, 2), date(2023, 12, 31)]
        )
    stored += rng.choices(stored, k=100)
    published = rng.sample(stored, 250) + _events(
        rng, 400, ["2024-02-02 00:00:00", "2024-02-04 23:00:00", *BASE_TIMESTAMPS]
    )
    outbound = [
        row
        | {
            "timestamp": row["timestamp"].replace(
                microsecond=rng.choice([0, 1, 120000])
            )
        }
        for row in published
    ]
    return {
        "user_events": stored,
        "event_messages": _messages(rng, published + rng.choices(published, k=100)),
        "outbound_events": outbound
        + [outbound[0] | {name: None} for name in ("action", "timestamp", "region")],
        "offset_commits": [
            ("table_loader", 20, 900, at(0)),
            ("table_loader", 20, 300, at(5)),
            ("table_loader", 20, 400, at(5)),
            ("table_loader", 21, 10**12, at(0)),
            ("", 22, 0, at(0)),
            ("elsewhere", 99, 5, at(0)),
        ],
        "hourly_increments": [(at("2023-12-31 23:00:00"), "view", "", 2**40, 1, 1)] * 2,
    }


def _events(rng: random.Random, count: int, base_timestamps: list[str]) -> list[dict]:
    def sample_text(default: str) -> str:
        return default if rng.random() < 0.5 else rng.choice(TEXTS)

    return [
        event(
            at(rng.choice(base_timestamps))
            + timedelta(seconds=rng.choice(TIME_OFFSETS_SECS) * rng.choice([-1, 1])),
            sample_text("busy"),
            sample_text("hit"),
            rng.choice(ACTIONS),
            event_id=sample_text(f"odd{i}"),
            platform=sample_text("web"),
            region=sample_text("North"),
            session_id=sample_text("s1"),
            duration_seconds=rng.choice(DURATIONS),
        )
        for i in range(count)
    ]


def _messages(rng: random.Random, events: list[dict]) -> list[dict]:
    valid_json = wire_text(events[0])
    values = [
        *events,
        None,
        "",
        "null",
        "[]",
        valid_json[:-1],
        valid_json + " x",
        f"[{valid_json}]",
        '{"timestamp": "2024"}',
    ]
    rng.shuffle(values)
    arrivals = [
        "2024-01-30 18:00:00.001",
        "2024-02-01 23:59:59.999",
        "2024-02-02 00:00:00",
        "2024-02-04 23:30:00.5",
    ]
    return [
        make_message(
            3 * offset,
            value,
            rng.choice([20, 21, 22]),
            rng.choice(arrivals),
            rng.choice([None, "", "busy"]),
        )
        for offset, value in enumerate(values)
    ]
