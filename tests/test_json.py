"""Tests that compare the JSON column expressions with Python's built-in parser."""

import json
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit

from meshwatch import topics
from meshwatch.functions import json_fields as fields
from meshwatch.functions.clock import format_utc_timestamp, truncate_to_hour, utc_date
from meshwatch.functions.json_values import filter_json_objects, json_type
from meshwatch.operators.envelopes import mark_processed
from meshwatch.sources.tables import create_small_df
from tests.support import timestamp_at, json_number, normalize_rows, strict_object

# Synthetic payloads that deliberately cover edge cases and malformed JSON.
HANDWRITTEN_PAYLOADS = [
    '{"a": 1, "A": 2, "s": "x", "n": 7}',
    '{"a": 1.0, "s": " padded ", "n": 5.0}',
    '{"a": "1", "s": 1, "n": "7"}',
    '{"a": true, "s": null, "n": 5.5}',
    '{"a": null, "s": ["x"], "n": 9007199254740993}',
    '{"a": [], "n": 99999999999999999999}',
    '{"a": "NaN", "A": "Infinity", "n": 1e3}',
    '{"a": "", "s": "", "n": 1e-30}',
    '{"a": 0, "a": 1}',
    '{"a": 1, "a": "last"}',
    '{"a": "first", "a": 0}',
    '{"a": 1, "a": null}',
    '{"\\u0061": -2.5E-1, "s": "\\u6e29 \\"q\\" {}"}',
    '{"nested": {"a": 1, "a": 2}, "x.y": 3, "processed": false}',
    ' \n{\n  "a": 1\n}\t',
    "{}",
    '{"a": 1} trailing',
    '{"a": 1}{"a": 0}',
    '{"a": 1},{"a": 0}',
    '{"a": 1},0]',
    '{"a": 1,}',
    '{"a": NaN}',
    '{"other": NaN, "a": 1}',
    '{"a": 01}',
    "{'a': 1}",
    '{"a": 1, "s": "raw\ttab"}',
    '{"a": 1, "other": "bad \\x escape"}',
    '{"a": 1, "s": "cut off}',
    '{"a": 1',
    '[{"a": 1}]',
    '"{}"',
    "17",
    "null",
    " ",
    "",
    None,
]


def damaged(seed):
    """Mutate a valid handwritten payload by randomly deleting, inserting or replacing a few characters."""
    rng = random.Random(seed)
    text = rng.choice([text for text in HANDWRITTEN_PAYLOADS if strict_object(text)])
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice([*'{}[]",:\\ -+.01/#\t\n\x0b\xa0', "", ""])
        text = text[:position] + replacement + text[position + seed % 2 :]
    return text


PAYLOADS = [*HANDWRITTEN_PAYLOADS, *map(damaged, range(20_000))]
VALID_OBJECTS = {
    index: doc
    for index, doc in enumerate(map(strict_object, PAYLOADS))
    if doc is not None
}


@pytest.fixture
def messages(spark):
    return create_small_df(
        spark, enumerate(PAYLOADS), "id int, payload string"
    ).repartition(2)


def test_read_fields_does_not_coerce_json_types(messages):
    parsed_df = fields.read_fields(
        messages,
        values=fields.number_array_field(["a", "A", "x.y", "a", "n"]),
        flag=fields.flag_field("a"),
        text=fields.text("s"),
        whole=fields.integer_field("n"),
    )

    def parse_integer(payload):
        # Parse as Fraction, because a float would round 9999999999999.9999999 to an integer.
        value = json.loads(payload, parse_float=Fraction).get("n")
        is_integer = type(value) in (int, Fraction) and value % 1 == 0
        return int(value) if is_integer and abs(value) < 2**63 else None

    assert normalize_rows(parsed_df.drop("payload")) == [
        (
            index,
            [json_number(doc.get(key)) for key in ("a", "A", "x.y", "a", "n")],
            {0: 0, 1: 1}.get(json_number(doc.get("a"))),
            doc["s"] if isinstance(doc.get("s"), str) else None,
            parse_integer(PAYLOADS[index]),
        )
        for index, doc in VALID_OBJECTS.items()
    ]


def test_entry_types_use_last_value_of_duplicate_keys(messages):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    entries_df = filter_json_objects(messages).select("id", explode("entries"))
    expected = [
        (i, k, type_names.get(type(v), "number"))
        for i, doc in VALID_OBJECTS.items()
        for k, v in doc.items()
    ]
    assert normalize_rows(
        entries_df.select("id", "key", json_type(col("value")))
    ) == sorted(expected)


def test_mark_processed_preserves_other_entries_and_deduplicates_keys(messages):
    marked_rows = normalize_rows(
        mark_processed(fields.read_fields(messages), lit(True))
    )
    assert [row[0] for row in marked_rows] == list(VALID_OBJECTS)
    for index, payload, key_count in marked_rows:
        expected = VALID_OBJECTS[index] | {"processed": True}
        assert json.loads(payload) == expected
        assert (
            key_count
            == len(expected)
            == len(json.loads(payload, object_pairs_hook=list))
        )


def test_mark_processed_drops_overwritten_entries_and_keeps_others_verbatim(spark):
    preserved = f'"huge": 1e999, "long":{"7" * 42},\n"half": "\\ud800", "n": {{"processed": [1.50, "\\",}}\\\\"]}}'
    payloads = [
        f'{{{preserved},"processed": false}} ',
        f' {{"huge": [{{}}, 1],"\\u0070rocessed":0,{preserved}}}',
    ]
    marked_df = mark_processed(
        create_small_df(spark, zip(payloads), "payload string"), lit(True)
    )
    assert normalize_rows(marked_df) == [(f'{{"processed":true,{preserved}}}', 5)] * 2


def test_filtered_field_is_parsed_once(messages):
    parsed_df = fields.read_fields(
        messages, a=fields.number("a"), s=fields.text("s")
    ).where("a > 0")
    assert (
        parsed_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_timestamp_field_rejects_invalid_and_malformed_values(spark):
    valid = ["2025-03-09 02:30:00", "2024-02-29 23:59:59", "1500-01-01 00:00:00"]
    invalid = [
        "2025-02-30 08:00:00",
        "2025-3-9 02:30:00",
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
    ]
    invalid += [
        "2025-03-09 02:30:60",
        "2025-03-09 02:30:00\n",
        "2025-03-09 02:30:00.5",
        "",
        0,
    ]
    df = create_small_df(
        spark,
        [(json.dumps({"t": text}),) for text in valid + invalid],
        "payload string",
    )
    parsed_df = (
        fields.read_fields(df, t=fields.timestamp_field("t")).select("t").dropna()
    )
    assert normalize_rows(parsed_df) == [
        (datetime.fromisoformat(text),) for text in sorted(valid)
    ]


def test_datetime_functions_ignore_session_time_zone(spark):
    timestamps = [timestamp_at(-4 * 3600 - 0.25), timestamp_at(61.999)]
    df = create_small_df(
        spark, [(timestamp,) for timestamp in timestamps], "t timestamp"
    )
    assert normalize_rows(
        df.select(format_utc_timestamp("t"), utc_date("t"), truncate_to_hour("t"))
    ) == [
        (f"{t:%Y-%m-%d %H:%M:%S}", t.date(), datetime(t.year, t.month, t.day, t.hour))
        for t in timestamps
    ]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("a_.*", ["a_", "a_1", "a_12"]),
        ("a_.*|b.*", ["a_", "a_1", "a_12", "ba_1"]),
        (r"a_\d", ["a_1"]),
    ],
)
def test_topic_patterns_require_full_match(spark, pattern, expected):
    topics_df = create_small_df(
        spark,
        [(name,) for name in ("a_", "a_1", "a_12", "A_1", "ba_1")],
        "topic string",
    )
    assert (
        sorted(
            row.topic
            for row in topics_df.where(topics.matches_pattern(pattern)).collect()
        )
        == expected
    )
