"""Tests for decoding, validation and encoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.functions.clock import round_to_sql_datetime
from eventweir.operators.decode import decode, valid
from eventweir.operators.encode import encode
from eventweir.plans.messages.quality import payload_schema_drift
from eventweir.sources.tables import outbox_schema
from eventweir.topics import LOGIN, TIME, TextField, TimeField, Topic
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    sha1,
    write_inputs,
)

MESSAGES_SCHEMA = "topic string, payload string"
VALID_PAYLOAD = (
    '{"Email":"a@example.com","Time":"2024-01-01T10:00:00","SessionId":"s1"}'
)


def with_member(member: str) -> str:
    return f"{VALID_PAYLOAD[:-1]},{member}}}"


def with_time(text: str) -> str:
    return VALID_PAYLOAD.replace("2024-01-01T10:00:00", text)


PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        f" \r\n{VALID_PAYLOAD}\t",
        VALID_PAYLOAD.replace("SessionId", r"Session\u0049d"),
        VALID_PAYLOAD.replace("a@example.com", "").replace("s1", ""),
        VALID_PAYLOAD.replace("a@example.com", "e" * 100).replace("s1", "😀" * 50),
        VALID_PAYLOAD.replace("s1", r"=\"\\\u0000\ud83d\ude00"),
        VALID_PAYLOAD.replace("s1", "null"),
        '{"Time":17,"Email":{"a":1,"a":2},' + VALID_PAYLOAD[1:],
        with_member('"Email":"last@example.com"'),
        with_member('"Build":7,"Device":"tv"'),
        with_member('"Meta":{"Time":null,"Time":[1e999]}'),
        with_member('"Digits":' + "9" * 2_000 + ".5"),
        with_member('"Trace":"' + r"at \"Step\"\n" * 20_000 + '"'),
        with_member('"Deep":' + "[" * 500 + "]" * 500),
        *map(
            with_time,
            [
                "2024-02-29",
                "2024-01-01T10:00",
                "2024-01-01T10:00Z",
                "2024-01-01T10:00-14:00",
            ],
        ),
        *map(
            with_time,
            [
                "2024-01-01T10:00:00.1234567+03:00",
                "2024-01-01T10:00:00.9999999999999999",
            ],
        ),
        *map(
            with_time,
            ["1753-01-01", "1752-12-31T23:30:00-00:30", "9999-12-31T23:59:59.9970009Z"],
        ),
    ],
    "empty_payload": [None, ""],
    "malformed_json": [
        *[
            " ",
            "null",
            "[]",
            "42",
            '"}"',
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD.replace('"', "'"),
            "\ufeff" + VALID_PAYLOAD,
        ],
        *[
            VALID_PAYLOAD + suffix
            for suffix in (
                "]",
                "}",
                ",",
                " x",
                VALID_PAYLOAD,
                f",{VALID_PAYLOAD}",
                ",{}]",
                "\x00",
                "//",
            )
        ],
        *map(
            with_member,
            [
                "",
                '"a":NaN',
                '"a":01',
                '"a":+1',
                '"a":1.',
                '"a":"\t"',
                r'"a":"\x"',
                "a:1",
                '"a":tru',
            ],
        ),
        *map(
            with_member, ['"a":"open\n', '"a":"open\n,"b":1', '"a":[1?]', '"a":{"b":1?']
        ),
        '{"a":"}' + r"\"" * 50_000,
    ],
    "wrong_type": [
        *map(
            with_member,
            [
                '"Email":5',
                '"Time":17',
                '"Time":null',
                '"SessionId":["s"]',
                '"Email":1e999',
            ],
        )
    ],
    "bad_timestamp": [
        *map(
            with_time,
            [
                "",
                "nope",
                "2024-01-01 10:00:00",
                "2023-02-29",
                "0000-01-01",
                "2024-01-01Z",
                "2024-1-1",
            ],
        ),
        *map(
            with_time,
            [
                "2024-01-01T24:00",
                "2024-01-01T10:00:60",
                "2024-01-01T10:00+14:01",
                "2024-01-01t10:00z",
            ],
        ),
        *map(
            with_time,
            [
                "2024-01-01T10:00:00.",
                "2024-01-01T10:00:00." + "1" * 17,
                "٢٠٢٤-01-01",
                r"2024-01-01\n",
            ],
        ),
        '{"Time":"nope"}',
    ],
    "missing_field": [
        "{}",
        VALID_PAYLOAD.lower(),
        with_member('"Email":null'),
        f'{{"Data":{VALID_PAYLOAD}}}',
    ],
    "too_long": [
        VALID_PAYLOAD.replace("a@example.com", "e" * 101),
        with_time("1700-01-01").replace("s1", "s" * 51),
    ],
    "out_of_range": [
        *map(
            with_time,
            [
                "0001-01-01T00:00+14:00",
                "1753-01-01T00:00+00:01",
                "9999-12-31T23:59:59.998",
            ],
        )
    ],
}


def assert_decode_matches_reference(spark, messages: list[tuple]) -> None:
    columns = ("email", "event_time", "session_id")
    expected = []
    for topic, payload in messages:
        reason, values = one_by_one.decode(topic, payload)
        expected.append(
            (topic, payload, sha1(payload), reason, *map(values.get, columns))
        )
    assert_same_rows(
        collect_rows(decode(create_df(spark, MESSAGES_SCHEMA, messages))), expected
    )


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_decode_reports_first_matching_rejection_reason(spark, reason):
    messages = [("LogIn", payload) for payload in PAYLOADS_BY_REASON[reason]]
    assert [
        payload
        for _, payload in messages
        if one_by_one.decode("LogIn", payload)[0] != reason
    ] == []
    assert_decode_matches_reference(spark, messages)


def test_decode_selects_schema_by_topic(spark):
    messages = [
        ("LogOut", with_member('"Email":5')),
        ("login", VALID_PAYLOAD),
        ("Other", None),
    ]
    decoded_df = decode(create_df(spark, MESSAGES_SCHEMA, messages)).select(
        "reason", "email", "session_id"
    )
    assert collect_rows(decoded_df) == [
        (None, None, "s1"),
        ("unknown_topic", None, None),
        ("unknown_topic", None, None),
    ]


@pytest.mark.parametrize(
    ("padding", "count"),
    [("", 20_000), (f'"{"n" * 50_001}":0,', 1_500)],
    ids=["short", "long"],
)
def test_decode_matches_reference_on_fuzzed_payloads(spark, padding, count):
    rng = random.Random(1)
    # Mutating a surrogate pair would leave a lone surrogate, for which the result is undefined.
    seed_payloads = [
        p
        for p in sum(PAYLOADS_BY_REASON.values(), [])
        if p and len(p) < 300 and "ud8" not in p
    ]
    tokens = [*'{}[]",:\\ \n-+.019eTZ=é', "null", '"Time"', '"Email":', '","', ""]
    messages = []
    for _ in range(count):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randrange(2) :]
            )
        messages.append(
            (rng.choice(["LogIn", "LogOut"]), payload.replace("{", "{" + padding, 1))
        )
    assert_decode_matches_reference(spark, messages)


@pytest.mark.parametrize("tolerant", [False, True])
def test_decode_does_not_limit_nesting_depth_or_field_name_length(spark, tolerant):
    reasons = {
        with_member(f'"{"n" * 60_000}":{value}'): None
        for value in ("1", " 1", '{"a":[]}')
    }
    for depth in (499, 500, 750, 12_000):
        nested = '[{"a":' * depth + r'"]\""' + "}]" * depth
        reasons |= {
            with_member(f'"Deep":{nested}'): None,
            f'{{"Email":{nested},{VALID_PAYLOAD[1:]}': None,
        }
        reasons[with_member(f'"Email":{nested}')] = "wrong_type"
        malformed = [
            nested[:-1],
            nested.replace("}]", "]}", 1),
            nested.replace('"]', '"\t'),
            nested.replace('""', '"",'),
        ]
        reasons |= {
            with_member(f'"Deep":{value}'): "malformed_json" for value in malformed
        }
        reasons |= dict.fromkeys(
            [nested, with_member(f'"Deep":{nested}') + ",{}"], "malformed_json"
        )
    decoded_df = decode(
        create_df(spark, MESSAGES_SCHEMA, [("LogIn", payload) for payload in reasons]),
        tolerant=tolerant,
    )
    expected = [
        (reason, None if reason else "a@example.com") for reason in reasons.values()
    ]
    assert collect_rows(decoded_df.select("reason", "email")) == expected


def test_schema_drift_reports_deeply_nested_values_and_long_field_names(
    spark, tmp_path
):
    payload = f'{{"a":{"[" * 20_000}{"]" * 20_000},"{"n" * 60_000}":null,"b":-1e999,"c":true,"d":{{}},"e":"["}}'
    drift_df = payload_schema_drift(
        spark, write_inputs(tmp_path, topic_log=[("Other", 0, 0, at(), payload)])
    )
    expected_types = {
        "a": "array",
        "n" * 60_000: "null",
        "b": "number",
        "c": "boolean",
        "d": "object",
        "e": "string",
    }
    assert (
        dict(collect_rows(drift_df.select("field_name", "json_type"))) == expected_types
    )


def test_tolerant_decode_relaxes_only_ascii_case_and_timestamp_separator(spark):
    reasons = {
        '{"email":"A","TIME":"2024-01-01 10:00","sessionid":"x","SESSIONID":"S"}': None,
        VALID_PAYLOAD.replace("SessionId", "Session\u0130d"): "missing_field",
        with_time("2024-01-01  10:00"): "bad_timestamp",
        with_member('"time":5'): "wrong_type",
    }
    decoded_df = decode(
        create_df(spark, MESSAGES_SCHEMA, [("LogIn", payload) for payload in reasons]),
        tolerant=True,
    )
    assert dict(collect_rows(decoded_df.select("payload", "reason"))) == reasons
    assert collect_rows(valid(decoded_df).select("email", "session_id")) == [("A", "S")]


def test_shared_column_supports_per_topic_field_name_and_max_length(spark):
    ping_topic = Topic(
        "Ping", "ping", (TextField("Sid", "session_id", 2), TimeField("At", "seen_at"))
    )
    messages = [
        ("Ping", '{"Sid":"ab","At":"2024-03-14"}'),
        ("Ping", '{"At":"2024-03-14","Sid":"abc"}'),
        ("Ping", VALID_PAYLOAD),
    ]
    decoded_df = decode(
        create_df(spark, MESSAGES_SCHEMA, messages), [LOGIN, ping_topic]
    ).select("reason", "session_id", "seen_at")
    assert collect_rows(decoded_df) == [
        (None, "ab", at()),
        ("too_long", None, None),
        ("missing_field", None, None),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        (TIME,),
        LOGIN.text_fields,
        (*LOGIN.fields, LOGIN.fields[0]),
        (*LOGIN.fields, TextField("Reason", "reason", 5)),
        (TIME, TextField("a b", "session_id", 5)),
    ],
)
def test_topic_constructor_rejects_invalid_fields(fields):
    with pytest.raises(ValueError):
        Topic("Ping", "ping", tuple(fields))


TIMES = st.datetimes(
    datetime(1753, 1, 1), datetime(9999, 12, 31), timezones=st.just(timezone.utc)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    events=st.lists(
        st.tuples(st.just(0), st.text(max_size=100), TIMES, st.text(max_size=50)),
        min_size=10,
    )
)
def test_encode_decode_round_trip(spark, events):
    decoded_df = decode(
        encode(create_df(spark, outbox_schema(LOGIN), events), LOGIN, "message_no")
    )
    assert collect_rows(decoded_df.select("message_no", *LOGIN.columns)) == events


def test_encode_produces_expected_json(spark):
    events_df = create_df(
        spark, outbox_schema(LOGIN), [(1, 'é"\\/\t\x1f', at(microseconds=10), None)]
    )
    payload = r'{"Email":"é\"\\/\t\u001F","Time":"2024-03-14T00:00:00.000010Z","SessionId":null}'
    assert collect_rows(encode(events_df, LOGIN)) == [("LogIn", None, payload)]


@pytest.mark.parametrize("days", [0, -30_000])
def test_timestamps_round_to_sql_datetime_precision(spark, days):
    rounded_ms = {0: 0, 1: 0, 2: 3, 991: 990, 992: 993, 995: 997, 998: 997, 999: 1000}
    timestamps_df = create_df(
        spark,
        "time timestamp",
        [(at(days=days, milliseconds=ms),) for ms in rounded_ms],
    )
    expected = [(at(days=days, milliseconds=ms),) for ms in rounded_ms.values()]
    assert collect_rows(timestamps_df.select(round_to_sql_datetime("time"))) == expected
