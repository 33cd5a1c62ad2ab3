"""A small dataset of edge cases. All of it, including the corrupted text, is synthetic test data.

Timestamp and offset increments are drawn from a few values at the queries' thresholds, so ties and exact
boundaries are common: gaps of exactly 10, 60 and 300 seconds, whole hours, New York's DST gap, offsets on
both sides of block and bucket boundaries, and gaps of a trillion offsets.
"""

import random
from datetime import datetime, timedelta

START_TIME = datetime(2024, 3, 4, 23, 50)
DST_GAP_HOUR = datetime(2024, 3, 10, 2)
STEP_SECONDS = [0, 0, 0, 0.5, 1, 2, 5, 10, 11, 60, 60.000001, 300, 301, -7]
PAUSE_SECONDS = [3600, 6 * 3600, 6 * 3600 + 1]

# The starting offset of each partition.
LOG_PARTITIONS = {
    ("app_logs", 0): 3900,
    ("app_logs", 2): 0,
    ("app_logs", 7): 2**32 - 40,
    ("db_logs", 0): 60,
    ("db_logs", 1): 500,
    ("Db_logs", 0): 5,
    ("unread_logs", 3): 1000,
}
TEXT_PARTITIONS = {("chat_text", 0): 4090, ("chat_text", 1): 0, ("notes_text", 5): 77}

KEYS = [
    b"gate",
    b"gate",
    b"gate",
    b"GATE",
    b"db-1",
    b"",
    None,
    b"\xffa",
    b"\xfea",
    "～".encode(),
    "🌱".encode(),
]
LEVELS = [
    *["ERROR"] * 8,
    *["WARN"] * 4,
    "INFO",
    "DEBUG",
    "FATAL",
    "ERROR:",
    "ERROR_DB",
    "ERRORS",
    "Error",
    "x",
]
MESSAGES = [
    b"",
    b" ",
    b" disk 7 is full",
    b"\tdisk  9\tis full full",
    b" lost lease req=a",
    b" lost lease req=b req=a",
    b" xreq=c req=",
    b"req=d",
    b" caf\xe9 \xe2\x82 \xf0\x9f\x8c \xed\xa0\x80",
    " ٣ is no ASCII digit\u00a0here".encode(),
    b" failed\n  at step 1",
    b" failed\r",
    " failed\u2028".encode(),
    " failed\u0085".encode(),
]
EDGE_CASE_TIMESTAMPS = [
    "2024-03-04 24:00:00",
    "2023-02-31 24:00:00",
    "2024-02-30 10:00:00",
    "1969-12-31 23:59:59",
    "1582-10-10 00:00:01",
    "9999-12-31 23:59:59",
    "0000-01-01 00:00:00",
    "2024-03-04 10:00:60",
    "2024-03-04T10:00:00",
]
WORDS = [
    "a",
    "a",
    "a",
    "b",
    "b",
    "A",
    "a,",
    "",
    "",
    "é",
    "e\u0301",
    "\ufeffa",
    "x\ty\n",
    "～",
    "🌱",
]


def _make_log_payload(rng: random.Random, now: datetime) -> bytes | None:
    if rng.random() < 0.04:
        return rng.choice([None, b"", b"\xff", b'{"level": "ERROR"}'])
    event_time = now - timedelta(seconds=rng.choice([0, 0, 0, 0, 1, 120, 3600, -90]))
    timestamp = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.05
        else f"{event_time:%Y-%m-%d %H:%M:%S}"
    )
    separator = rng.choice([*" " * 12, "\t", "\n", "\x0b", "  ", "\u00a0"])
    message = rng.choice(
        [*MESSAGES, *[f" call failed req={rng.randrange(150)}".encode()] * 8]
    )
    return f"{timestamp}{separator}{rng.choice(LEVELS)}".encode() + message


def _make_text_payload(rng: random.Random, _now: datetime) -> bytes | None:
    if rng.random() < 0.1:
        return rng.choice([None, b"", b"   ", b"a \xff b\xe2\x82"])
    return " ".join(rng.choices(WORDS, k=rng.randrange(12))).encode()


def _make_records(rng: random.Random, partitions: dict, make_payload) -> list[tuple]:
    rows = []
    for partition_index, (partition, offset) in enumerate(partitions.items()):
        count = 500 if partition_index == 0 else 90
        now, key, payload = START_TIME, None, None
        for i in range(count):
            now += timedelta(
                seconds=rng.choice(
                    PAUSE_SECONDS if rng.random() < 0.01 else STEP_SECONDS
                )
            )
            now = DST_GAP_HOUR if i == count // 2 else now
            offset += 10**12 if rng.random() < 0.004 else rng.choice([*[1] * 20, 2, 64])
            if rng.random() > 0.25:
                key = rng.choice(KEYS)
                payload = make_payload(rng, now)
            rows += [(*partition, offset - 1, key, payload, now)] * rng.choice(
                [*[1] * 10, 2, 3]
            )
    return rows


def _make_outage_records() -> list[tuple]:
    """Generate a burst of errors with null keys in one partition, with hundreds of duplicates of the first record."""
    timestamps = [
        DST_GAP_HOUR + timedelta(minutes=40, seconds=4 * i) for i in range(50)
    ]
    rows = [
        ("db_logs", 4, offset, None, f"{ts} ERROR down".encode(), ts)
        for offset, ts in enumerate(timestamps)
    ]
    return rows + rows[:1] * 600


def _commits(rng: random.Random, records: list[tuple]) -> list[tuple]:
    rows = [
        ("failing", "app_logs", 0, None, START_TIME),
        ("alerting", "gone_logs", 0, 9, START_TIME),
    ]
    for group, count in (("alerting", 120), ("word_count", 25), ("Alerting", 12)):
        for topic, partition, offset, _, _, record_time in rng.sample(records, count):
            committed_offset = (
                None if rng.random() < 0.1 else offset + rng.choice([0, 1, 1, -3])
            )
            commit_time = rng.choice(
                [
                    record_time + timedelta(seconds=rng.choice([-5, 30, 4000])),
                    DST_GAP_HOUR,
                ]
            )
            if topic != "unread_logs":
                rows += [
                    (group, topic, partition, committed_offset, commit_time)
                ] * rng.choice([1, 1, 2])
    return rows


def _make_journal(rng: random.Random) -> list[tuple]:
    rows = [
        ("copy", START_TIME, "db_logs", 4, 30, 10),
        ("sum", START_TIME, "db_logs", 4, 20, 20),
    ]
    for job in ("copy", "sum"):
        for partition, initial_offset in (
            LOG_PARTITIONS | {("gone_logs", 0): 0}
        ).items():
            offset_range = (initial_offset, initial_offset)
            for batch in range(25):
                start, end = offset_range
                bad_ranges = [
                    (start, end),
                    (end - 3, end + 9),
                    (end + 4, end + 9),
                    (end, end - 2),
                    (0, 2 * 10**12),
                ]
                offset_range = (
                    rng.choice(bad_ranges)
                    if rng.random() < 0.08
                    else (end, end + rng.choice([0, 1, 5, 12]))
                )
                entry = (
                    job,
                    START_TIME + timedelta(minutes=40 * batch),
                    *partition,
                    *offset_range,
                )
                rows += [entry] * rng.choice([0, *[1] * 15, 2])
    return rows


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every table in random order, keyed by table name."""
    rng = random.Random(seed)
    logs = _make_records(rng, LOG_PARTITIONS, _make_log_payload)
    texts = _make_records(rng, TEXT_PARTITIONS, _make_text_payload)
    tables = {
        "log_records": logs + _make_outage_records(),
        "text_records": texts,
        "topic_partitions": [
            ("app_logs", 0, 3900, 4100),
            ("app_logs", 2, 10, 40),
            ("app_logs", 5, 0, 0),
            ("app_logs", 7, 2**32, 2**32 + 9),
            ("db_logs", 0, 60, 70),
            ("db_logs", 4, 40, 45),
            ("chat_text", 0, 4090, 4200),
        ],
        "saved_offsets": [
            ("app_logs", 0, 4096),
            ("app_logs", 2, 9),
            ("db_logs", 0, 75),
            ("db_logs", 1, 510),
            ("chat_text", 0, 4090),
            ("notes_text", 5, 10**15),
            ("gone_logs", 0, 3),
        ],
        "pending_ranges": [
            ("app_logs", 0, 4096, 4000),
            ("app_logs", 5, 0, 0),
            ("db_logs", 0, 60, 75),
            ("db_logs", 1, 510, 520),
            ("db_logs", 4, 0, 5),
            ("Db_logs", 0, 5, 6),
            ("chat_text", 0, 4090, 4090),
        ],
        "stored_totals": [
            *(
                (START_TIME + timedelta(minutes=3 * step), step % 3)
                for step in range(12)
            ),
            (datetime(1970, 1, 1), 4),
            (DST_GAP_HOUR + timedelta(minutes=40), 2**33),
        ],
        "group_commits": _commits(rng, logs + texts),
        "batch_ranges": _make_journal(rng),
        "documents": [
            (
                doc_id,
                None if row[4] is None else row[4].decode(errors="replace"),
                rng.choice(["web", "", None]),
            )
            for doc_id, row in enumerate(texts)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
