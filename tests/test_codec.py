"""Test wire format encoding and decoding. All malformed messages in this module are synthetic."""

import json
import random
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    to_multiset,
    event,
    create_df,
    create_messages_df,
    plan_of,
    collect_tuples,
)
from watchtide.functions.times import as_utc
from watchtide.operators import codec
from watchtide.operators.audits import message_schema_drift
from watchtide.plans import storage
from watchtide.schema import EVENT_FIELDS, TEXT_FIELDS
from watchtide.sources.dataset import event_messages, user_events

TIMESTAMP_FIELD = '"timestamp": "2024-01-30T10:00:00"'
VALID_PAYLOAD = f"{{{TIMESTAMP_FIELD}}}"


def timed(text: str) -> str:
    return json.dumps({"timestamp": text})


def with_duration(literal: str) -> str:
    return f'{{{TIMESTAMP_FIELD}, "duration_seconds": {literal}}}'


MALFORMED_PAYLOADS = [
    None,
    *(
        "",
        " ",
        "{bad",
        "7",
        "null",
        '""',
        "[]",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        json.dumps(VALID_PAYLOAD),
    ),
    *(
        VALID_PAYLOAD + suffix
        for suffix in (
            " x",
            "}",
            "]",
            ",",
            VALID_PAYLOAD,
            "," + VALID_PAYLOAD,
            ",{}]",
            ',"_end":"0"}',
            "//",
            "\x0b",
            "t",
        )
    ),
    *(
        f"{{{TIMESTAMP_FIELD}, {rest}}}"
        for rest in (
            "",
            '"a": NaN',
            '"a": 01',
            '"a": "\t"',
            '"a": "\\q"',
            '"a": {"b": tru}',
        )
    ),
    *map(
        with_duration,
        (
            '"42"',
            '""',
            "12.5",
            "42.0",
            "1e2",
            "true",
            "[1]",
            "{}",
            "2147483648",
            "-2147483649",
        ),
    ),
    *map(
        with_duration,
        ("9" * 30, '3, "duration_seconds": "3"', '3, "duration_seconds": 2147483648'),
    ),
    f'{{"a": {VALID_PAYLOAD}',
    '{"duration_seconds": "x"}',
    "\ufeff" + VALID_PAYLOAD,
]
BAD_TIMESTAMP_PAYLOADS = [
    *("{}", " {\n} ", '{"timestamp": null}', '{"timestamp": 1706608800}'),
    *(VALID_PAYLOAD.replace("times", "Times"), f'{{"a": {VALID_PAYLOAD}}}'),
    *map(
        timed,
        (
            "",
            "2024",
            "2024-01-30",
            "2024-01-30T10:00",
            "2024-1-30T10:00:00",
            "30/01/2024 10:00",
        ),
    ),
    *map(
        timed,
        (
            "2024-02-30T10:00:00",
            "2023-02-29T10:00:00",
            "2024-01-30T24:00:00",
            "2024-01-30T10:00:60",
        ),
    ),
    *map(
        timed,
        (
            "0000-01-01T00:00:00",
            "0001-01-01T00:00:00+01:00",
            " 2024-01-30T10:00:00",
            "２０２４-01-30T10:00:00",
        ),
    ),
    *(
        timed("2024-01-30T10:00:00" + suffix)
        for suffix in ("\n", ".", "z", "+04", "+0400", "+24:00", "+04:60", " UTC")
    ),
]
TIMESTAMP_CASES = {
    "2024-01-30T10:00:00.999999999": "2024-01-30 10:00:00",
    "2024-01-30 10:00:00Z": "2024-01-30 10:00:00",
    "2024-01-30T01:00:00.5+05:30": "2024-01-29 19:30:00",
    "2024-01-30T23:45:00-00:30": "2024-01-31 00:15:00",
    "2024-02-29T00:00:00+23:59": "2024-02-28 00:01:00",
    "2024-03-10T02:30:00": "2024-03-10 02:30:00",
    "1969-12-31T23:59:59.9": "1969-12-31 23:59:59",
    "1582-10-10T00:00:00": "1582-10-10 00:00:00",
}


def decode(spark, payloads: list) -> list:
    """Return the decoded event tuple or the reject reason for each payload."""
    decoded_df = codec.decode_messages(create_messages_df(spark, payloads))
    events = [
        (row[0], row[1:])
        for row in collect_tuples(
            codec.filter_accepted(decoded_df).select("log_offset", *EVENT_FIELDS)
        )
    ]
    reasons = collect_tuples(
        codec.rejected(decoded_df).select("log_offset", "reject_reason")
    )
    return [outcome for _, outcome in sorted(events + reasons)]


def decode_in_python(text: str):
    """Decode a payload with standard library parsers, as a reference for the Spark decoder."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return codec.MALFORMED_JSON
    duration = body.get("duration_seconds") if isinstance(body, dict) else "no object"
    if duration is not None and not (
        type(duration) is int and -(2**31) <= duration < 2**31
    ):
        return codec.MALFORMED_JSON
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\d[T ](?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    )
    try:
        timestamp = as_utc(
            datetime.fromisoformat(
                re.fullmatch(timestamp_pattern, body["timestamp"], re.ASCII)[0]
            )
        )
    except (KeyError, TypeError, ValueError, OverflowError):
        return codec.BAD_TIMESTAMP
    values = ("" if body.get(name) is None else body[name] for name in TEXT_FIELDS)
    text_values = (
        (
            v
            if isinstance(v, str)
            else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        )
        for v in values
    )
    return (*text_values, timestamp.replace(microsecond=0), duration)


@pytest.mark.parametrize(
    ("texts", "reason"),
    [(MALFORMED_PAYLOADS, "malformed_json"), (BAD_TIMESTAMP_PAYLOADS, "bad_timestamp")],
)
def test_rejects_invalid_messages_with_expected_reason(spark, texts, reason):
    assert dict(zip(texts, decode(spark, texts), strict=True)) == dict.fromkeys(
        texts, reason
    )


def test_timestamps_are_converted_to_utc_and_truncated_to_seconds(spark):
    decoded = decode(spark, [timed(text) for text in TIMESTAMP_CASES])
    assert [str(fields[7]) for fields in decoded] == list(TIMESTAMP_CASES.values())


def test_applies_field_defaults_and_preserves_text(spark):
    payload = f"""\n {{"event_id": null, "user_id": 12, "content_id": true, "action": " Vi\\u00e9w\\n",
        "platform": {{"a": [1, 2]}}, "Region": "x", "session_id": "a", "session_id": "b",
        "duration_seconds": "x", "duration_seconds": -2147483648, "client": {{"region": "y"}}, {TIMESTAMP_FIELD}}}\t"""
    expected = (
        "",
        "12",
        "true",
        " Viéw\n",
        '{"a":[1,2]}',
        "",
        "b",
        datetime(2024, 1, 30, 10),
        -(2**31),
    )
    assert decode(spark, [payload]) == [expected]


def test_preserves_numeric_literals_in_text_fields(spark):
    numbers = [
        "1.50",
        "1e3",
        "12345678.5",
        "-0",
        "1e400",
        "0.1234567890123456789",
        "-7E-2",
    ]
    other_fields = '"content_id": {"user_id": 2}, "region": "\\"action\\": 1.50", "action": "5 stars"'
    payloads = [
        f'{{{TIMESTAMP_FIELD}, "user\\u005Fid" : {number}, {other_fields}}}'
        for number in numbers
    ]
    parsed_df = codec.parse_events(create_messages_df(spark, payloads)).select(
        "user_id", "content_id", "region", "action"
    )
    assert set(collect_tuples(parsed_df)) == {
        (number, '{"user_id":2}', '"action": 1.50', "5 stars") for number in numbers
    }


def test_schema_drift_counts_last_json_type_of_each_top_level_key(spark):
    extra_fields = '"a": "7", "b": 1e400, "c": false, "d": null, "e": {"x": 1}, "\\u00e9": ["\\""], "": "null", "a": "{"'
    payloads = [
        f'{{"user_id": "u", {extra_fields}, "user_id": 5}}',
        " { } ",
        with_duration('"x"'),
        VALID_PAYLOAD,
        *MALFORMED_PAYLOADS[:29],
    ]
    drift = {
        row[1:3]: row[3:]
        for row in collect_tuples(
            message_schema_drift(create_messages_df(spark, payloads)).drop("first_seen")
        )
    }
    unknown = {
        "a": "string",
        "b": "number",
        "c": "boolean",
        "d": "null",
        "e": "object",
        "é": "array",
        "": "string",
    }
    known = {(field, "absent"): 4 for field in EVENT_FIELDS} | {
        ("timestamp", "absent"): 2,
        ("timestamp", "string"): 2,
    }
    known |= {("user_id", "absent"): 3, ("user_id", "number"): 1}
    known |= {("duration_seconds", "absent"): 3, ("duration_seconds", "string"): 1}
    expected = {key: (True, n, n / 4) for key, n in known.items()} | dict.fromkeys(
        unknown.items(), (False, 1, 0.25)
    )
    assert drift == expected


def test_fuzzed_messages_match_python_reference_decoder(spark):
    rng = random.Random(3)
    base_payload = '{"user_id":"u","x":[1,{"y":null}],"action":7,'
    base_payload += '"timestamp":"2024-02-29T23:59:09.5+01:30","duration_seconds":42}'

    def mutate_payload() -> str:
        payload = base_payload
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *'{}[]",:\\ -.019Zn\n'])
                + payload[pos + rng.choice([0, 1, 1, 4]) :]
            )
        return payload

    payloads = [mutate_payload() for _ in range(20_000)]
    results = zip(payloads, decode(spark, payloads), strict=True)
    assert [
        (payload, actual)
        for payload, actual in results
        if actual != decode_in_python(payload)
    ] == []


def test_encoding_preserves_key_order_nulls_and_microseconds(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-01-30T10:00:00.120000",
        "0099-01-01T00:00:00.000001",
    ]
    rows = [
        *(event(timestamp, user="") for timestamp in timestamps),
        event(user="", timestamp=None, region=None),
    ]
    keys, values = zip(
        *collect_tuples(codec.encode_events(create_df(spark, rows, EVENT_FIELDS))),
        strict=True,
    )
    bodies = [json.loads(value) for value in values]
    assert set(keys) == {""}
    assert all(list(body) == list(EVENT_FIELDS) for body in bodies)
    assert [body["timestamp"] for body in bodies] == [*timestamps, None]
    assert bodies[-1]["region"] is None


event_strategy = st.tuples(
    *[st.text()] * len(TEXT_FIELDS),
    st.datetimes(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
)


@settings(max_examples=8, deadline=None, database=None)
@given(rows=st.lists(event_strategy, min_size=10, max_size=30))
def test_encode_parse_round_trip(spark, rows):
    parsed_df = codec.parse_events(
        codec.encode_events(create_df(spark, rows, EVENT_FIELDS))
    )
    expected = [(*row[:7], row[7].replace(microsecond=0), row[8]) for row in rows]
    assert collect_tuples(parsed_df.select(*EVENT_FIELDS)) == expected


def test_exported_history_round_trips_to_stored_events(spark, odd_dir):
    parsed_df = codec.parse_events(storage.encode_events(spark, odd_dir))
    stored_df = user_events(spark, odd_dir)
    assert to_multiset(parsed_df.select("msg_key", *EVENT_FIELDS)) == to_multiset(
        stored_df.select("user_id", *EVENT_FIELDS)
    )


def test_filters_do_not_duplicate_json_parsing(spark, medium_dir):
    views_df = codec.parse_events(event_messages(spark, medium_dir)).filter(
        "action = 'view' AND user_id != ''"
    )
    from_json_matches = re.findall(
        r"(THEN )?from_json\(StructField\(event_id", plan_of(views_df)
    )
    assert sorted(from_json_matches) == ["", "THEN "]
