"""Generate small synthetic input tables with many ties, boundary values, duplicates and corrupt payloads.

Timestamps use a coarse grid so that events coincide exactly with each other and with window boundaries. The data
is skewed: one session, one account and one partition each hold about a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import at, login, logout, sha1

SESSIONS = [f"s{n}" for n in range(90)] + [
    "",
    " ",
    "S1",
    "s1 ",
    " s1",
    "s1\t",
    "é",
    "É",
    "\uffee",
    "😀" * 50,
]
DOMAINS = ["d0.example", "d1.example", "Tessivo.example", "tessivo.example.org"]
EMAILS = [f"u{n}@{DOMAINS[n % 4]}" for n in range(60)] + [
    "",
    "U1@d1.example",
    'q"\\@x',
    "\uffee@x",
    "😀@x",
]
OUTLIER_TIMESTAMPS = [
    datetime(1753, 1, 1, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 998500, tzinfo=timezone.utc),
    datetime(9000, 6, 1, 0, 0, 0, 1, tzinfo=timezone.utc),
]
CORRUPTIONS = [
    lambda payload: None,
    lambda payload: "",
    lambda payload: "{}",
    lambda payload: payload[:-1],
    lambda payload: payload + "]",
    lambda payload: payload.replace("SessionId", "sessionID"),
    lambda payload: payload.replace("T0", " 0").replace("T1", " 1"),
    lambda payload: payload[:-1] + ',"Time":null}',
    lambda payload: payload[:-1]
    + ',"Meta":{"a":1,"a":[2]},"Meta":[1e999],"Ok":true,"":-0.5}',
    lambda payload: payload.replace("@", r"\u0040"),
    lambda payload: json.dumps(
        json.loads(payload), indent=1, sort_keys=True, ensure_ascii=False
    ),
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def instant(self) -> datetime:
        """Return a timestamp in one of a few traffic bursts, twelve hours or days apart."""
        burst_start_hour = self.choice([0, 11.5, 12, 23.5, 24, 36, 95.5, 200])
        return at(
            burst_start_hour,
            minutes=5 * self.randrange(9),
            microseconds=self.choice([0, 0, 0, 1, -1, 2000]),
        )

    def event_time(self) -> datetime:
        return (
            self.choice(OUTLIER_TIMESTAMPS) if self.random() < 0.02 else self.instant()
        )

    def payload(self, topic: str) -> str | None:
        session_id = self.skewed(SESSIONS)
        index = SESSIONS.index(session_id)
        email = (
            self.choice(EMAILS)
            if self.random() < 0.25
            else EMAILS[index % len(EMAILS) if index % 3 else 0]
        )
        extra_fields = self.choice(
            [{}, {}, {}, {"Build": 7}, {"Build": f"1.{self.randrange(9)}"}]
        )
        if topic == "SessionRenew":
            extra_fields = {
                "Device": self.choice(["phone", "tv", "", "x" * 51, None, 5])
            }
        event_time = self.event_time()
        payload = (
            login(session_id, email, event_time, **extra_fields)
            if topic == "LogIn"
            else logout(session_id, event_time, **extra_fields)
        )
        return self.choice(CORRUPTIONS)(payload) if self.random() < 0.25 else payload


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    log_rows = _generate_log(rng)
    stored_rows = [row for row in log_rows if rng.random() < 0.3]
    logins = [
        (
            3 * n - 20,
            rng.skewed(EMAILS),
            rng.event_time(),
            session_id,
            rng.instant(),
            None,
        )
        for n, session_id in enumerate(_generate_stored_sessions(rng))
    ]
    logouts = [
        (
            2**33 - 5 * n,
            rng.event_time(),
            session_id,
            rng.instant(),
            rng.choice([None, rng.instant()]),
        )
        for n, session_id in enumerate(_generate_stored_sessions(rng))
    ]
    # Simulate a reconnect loop: each session starts five minutes after the previous one ends.
    logins += [
        (9000 + n, "loop@x", at(50, minutes=6 * n), f"loop{n}", at(60), None)
        for n in range(21)
    ]
    logouts += [
        (9000 + n, at(50, minutes=6 * n + 1), f"loop{n}", at(60), None)
        for n in range(21)
    ]
    edge_case_strings = [
        None,
        "x" * 51,
        "y" * 101,
        "\x01\x1f\x7f\n/\u2028",
        *SESSIONS[-20:],
    ]
    return {
        "topic_log": log_rows,
        "offset_commits": [
            (
                rng.choice(["ingest", "mirror"]),
                topic,
                partition,
                offset + rng.randrange(-1, 2),
                rng.instant(),
            )
            for topic, partition, offset, *_ in stored_rows
            if partition != 2
        ]
        * 2,
        "stored_logins": logins,
        "stored_logouts": logouts,
        "login_archive": _archive(rng, stored_rows, "LogIn"),
        "logout_archive": _archive(rng, stored_rows, "LogOut"),
        "stored_errors": [
            (
                500 - 2 * n,
                topic,
                partition,
                offset,
                payload or "",
                sha1(payload),
                rng.choice(["", f"failed at {n}"]),
            )
            for n, (topic, partition, offset, _, payload) in enumerate(
                rng.choices(log_rows, k=200)
            )
        ],
        "login_outbox": [
            (
                2 * n,
                rng.choice(edge_case_strings),
                rng.event_time(),
                rng.choice(edge_case_strings),
            )
            for n in range(-5, 60)
        ],
        "logout_outbox": [
            (n, rng.choice(edge_case_strings), rng.event_time() - timedelta(days=n % 2))
            for n in range(150)
        ],
    }


def _generate_log(rng: _RandomDataGenerator) -> list[tuple]:
    payloads: dict[tuple, str | None] = {}
    for _ in range(700):
        topic = rng.choices(
            ["LogIn", "LogOut", "SessionRenew", "login"], [12, 5, 2, 1]
        )[0]
        partition = rng.skewed([0, 1, 2, 3])
        offset, payload = rng.randrange(250) + (
            2**32 if partition == 1 else 0
        ), rng.payload(topic)
        # Some records are redelivered, and some payloads are resent at the next offset.
        for attempt in range(rng.choice([1, 1, 1, 1, 2, 3])):
            payloads.setdefault(
                (topic, partition, offset + attempt // 2, rng.instant()), payload
            )
    rows = [(*delivery_key, payload) for delivery_key, payload in payloads.items()]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _generate_stored_sessions(rng: _RandomDataGenerator) -> list[str]:
    return [
        rng.skewed(SESSIONS[::2] + [f"old{n}" for n in range(120)]) for _ in range(330)
    ]


def _archive(rng: _RandomDataGenerator, rows: list[tuple], topic: str) -> list[tuple]:
    records = {
        (row[1], row[2], sha1(row[4])): row[4] or "" for row in rows if row[0] == topic
    }
    return [
        (
            partition,
            offset,
            payload + rng.choice(["", "", "", "", "\r\n "]),
            digest,
            rng.instant(),
        )
        for (partition, offset, digest), payload in records.items()
    ]
