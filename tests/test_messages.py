"""Tests for message payload parsing. All malformed payloads here are synthetic."""

import json
import random
from datetime import UTC, datetime

from clickmere.jobs.events import route_messages
from clickmere.operators.messages import parse_messages, schema_drift
from clickmere.schemas import EVENT_COLUMNS
from tests.rows import ENVELOPE_ENDINGS, NOW, message, payload, collect_sorted_tuples

NULL_EVENT = (None, None, None, None)


def topic(frame, payloads):
    return frame(
        "topic_messages", [message(i, body) for i, body in enumerate(payloads)]
    )


def assert_parsed(frame, cases):
    parsed_rows = collect_sorted_tuples(
        parse_messages(topic(frame, cases)), "msg_offset", *EVENT_COLUMNS
    )
    assert dict(zip(cases, (row[1:] for row in parsed_rows))) == cases


def test_fields_are_parsed_independently(frame):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    cases = {
        payload(" e ", "vüe", value="hello world"): (" e ", "vüe", NOW, "hello world"),
        b' {"value":"1","extra":{"value":2},"event_id":""}\n': ("", None, None, "1"),
        b'{"Event_ID":"e","value":null}': NULL_EVENT,
        b'{"event_id":"first","event_id":"last"}': ("last", None, None, None),
        b'{"timestamp":1744070400}': (None, None, NOW, None),
        b'{"timestamp":-1}': (None, None, pre_epoch, None),
    }
    for invalid_timestamp in (
        b'"1744070400"',
        b"1744070400.5",
        b"9" * 18,
        b"true",
        b"[1]",
        b'"soon"',
    ):
        cases[b'{"timestamp":%s,"event_id":"e"}' % invalid_timestamp] = (
            "e",
            None,
            None,
            None,
        )
    cases[b'{"timestamp":{"a":1,"a":2},"event_id":"e"}'] = ("e", None, None, None)
    assert_parsed(frame, cases)


def test_non_string_json_values_preserve_raw_text(frame):
    raw_values = [
        "50",
        "12.50",
        "1e3",
        "-0",
        "12345678.9",
        "true",
        "[1,2]",
        '{"value":1.5}',
    ]
    raw_values += [
        '{"amount": 12.50, "n": 1e3}',
        '[ 12345678901234567890.5,\n"😀\\u0061]:,\\"" ]',
    ]
    cases = {
        f'{{"event_id":{text},"value": {text}}}'.encode(): (text, None, None, text)
        for text in raw_values
    }
    assert_parsed(frame, cases)


def test_raw_text_comes_from_last_top_level_occurrence_of_key(frame):
    expected_values = {
        b'{"device":{"value":1.00},"value": "1.0"}': "1.0",
        b'{"value":2.50,"device":{"value":"x"}}': "2.50",
        b'{"value":3.0,"note":"\\": 4.0","v\\u0061lue":3.00}': "3.00",
    }
    assert_parsed(
        frame,
        {body: (None, None, None, value) for body, value in expected_values.items()},
    )


def test_parsed_fields_match_python_json_for_random_payloads(frame):
    rng = random.Random(6)
    scalars = [
        "null",
        "7",
        "-0",
        "0.50",
        "1E+2",
        "1e999",
        '""',
        '"a: }"',
        '"ü"',
        '"\\n\\"7"',
        "01",
    ]
    cases = {}
    for _ in range(600):
        keys = rng.choice([EVENT_COLUMNS, rng.choices([*EVENT_COLUMNS, "extra"], k=4)])
        colon, comma = rng.choice([(":", ","), (": ", ", "), (" :\n", " ,")])
        raw_values = (
            f'"{NOW}"' if key == "timestamp" else rng.choice(scalars) for key in keys
        )
        body = (
            "{"
            + comma.join(f'"{key}"{colon}{text}' for key, text in zip(keys, raw_values))
            + "}"
        )
        try:
            event = json.loads(body, parse_int=str, parse_float=str)
        except json.JSONDecodeError:
            event = {}
        if "timestamp" in event:
            event["timestamp"] = datetime.fromisoformat(event["timestamp"])
        cases[body.encode()] = tuple(map(event.get, EVENT_COLUMNS))
    assert_parsed(frame, cases)


def test_large_payload_is_parsed_without_truncation(frame):
    text = 'line "7"\n' * 100_000
    body = json.dumps(
        {"tags": [1.5, "a"] * 100_000, "event_id": 2.5, "value": text}
    ).encode()
    assert collect_sorted_tuples(
        parse_messages(topic(frame, [body])), "event_id", "value"
    ) == [("2.5", text)]


def test_malformed_or_non_object_payloads_parse_to_nulls(frame):
    valid = payload()
    invalid = [None, b"", b"alive", b"7", b"null", b"\x83\xa7", valid[:-1], valid[:30]]
    invalid += [
        b"[%s]" % valid,
        valid + b" ok",
        valid + valid,
        valid + b"," + valid,
        valid + b"]",
    ]
    invalid += [
        b"{'event_id':'e'}",
        b'{"event_id":"e",}',
        b'{"event_id":"e","value":NaN}',
    ]
    invalid += [
        b'{"event_id":"e","value":"cut\n}',
        b'{"event_id":"\xff"}',
        b'{"event_id":"\\x"}',
    ]
    invalid += [valid + suffix.encode() for suffix in ENVELOPE_ENDINGS]
    assert_parsed(frame, dict.fromkeys(invalid, NULL_EVENT))


def test_is_object_matches_strict_json_parser_on_fuzzed_payloads(frame):
    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng, texts = random.Random(3), []
    fragments = [
        *'{}[],:"\\ 0',
        "",
        "null",
        "NaN",
        '"body":',
        '"event_id":',
        *ENVELOPE_ENDINGS,
    ]
    for _ in range(5_000):
        text = '{"event_id":"e","value":{"a":[1.50,{}]},"x":[null,"}"]}'
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([len(text), rng.randrange(len(text))])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    parsed_df = parse_messages(topic(frame, map(str.encode, texts)))
    assert collect_sorted_tuples(parsed_df, "msg_offset", "is_object") == list(
        enumerate(map(is_object, texts))
    )


def test_every_message_is_quarantined_or_accepted_once(frame, lake):
    cases = [
        (None, "no_payload"),
        (b"", "no_payload"),
        (b"\xff", "not_an_object"),
        (b"{}", "missing_id"),
        (b'{"event_id":"e"}', "bad_timestamp"),
        (payload(event_type="Click"), "wrong_type"),
        (payload(event_type=None), "wrong_type"),
        (payload(value=None), "missing_value"),
        (payload(value="Infinity"), "non_numeric_value"),
        (payload(value=""), "non_numeric_value"),
    ]
    messages_df = topic(
        frame, [body for body, _ in cases] + [payload("", value=" 1e2 ")]
    )
    for _ in range(2):
        route_messages(lake, messages_df)

    quarantined = collect_sorted_tuples(
        lake.quarantined_messages.read(), "msg_offset", "payload", "reason"
    )
    assert [row[1:] for row in quarantined] == cases
    assert collect_sorted_tuples(lake.accepted_messages.read(), *EVENT_COLUMNS) == [
        ("", "click", NOW, " 1e2 ")
    ]


def test_schema_drift_distinguishes_json_types_and_uses_last_duplicate_key(frame):
    payloads = [
        b'{"value":"1","a":{"b":1,"b":2},"\\u00fc ":"\\"true"}',
        b'{"value":"x","value":1e999,"a":[],"":null,"s":false}',
        b'{"value":1} trailing',
    ]
    drift_df = schema_drift(topic(frame, payloads))
    assert collect_sorted_tuples(
        drift_df, "field_name", "json_type", "messages", "declared"
    ) == [
        ("", "null", 1, False),
        ("a", "array", 1, False),
        ("a", "object", 1, False),
        ("s", "boolean", 1, False),
        ("value", "number", 1, True),
        ("value", "string", 1, True),
        ("ü ", "string", 1, False),
    ]
