"""Number quoting before JSON parsing keeps attribute values as written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from thermowatch.functions.text import _BARE_VALUE_NUMBER, keep_number_text
from thermowatch.sources.notifications import attribute_rows, entities_from_raw

# Made-up bodies, not real traffic: bare numbers, an escaped key inside a
# string, odd spacing, nested values, and numbers JSON does not allow.
CASES = [
    ('{"value": 9.40}', '{"value": "9.40"}'),
    ('{"a":"\\"value\\": 12}', '{"a":"\\"value\\": 12}'),
    ('{"x":{"value":-0.5e3 }}', '{"x":{"value":"-0.5e3" }}'),
    ('{"value":1,"value" :2]', '{"value":"1","value" :"2"]'),
    ('\\"value": 5}', '\\"value": 5}'),
    ('{"value":01}', '{"value":01}'),
    ('{"value": 7 , "b":[{"value":8}]}', '{"value": "7" , "b":[{"value":"8"}]}'),
    ('{"value":"23"}', '{"value":"23"}'),
    ('{"value":true}', '{"value":true}'),
]


@pytest.mark.parametrize("body,expected", CASES)
def test_keep_number_text(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(keep_number_text(F.col("body"))).first()[0] == expected


def test_the_matcher_can_skip_ahead_to_the_key():
    # Java only does so for a literal text that the pattern begins with, not for one in a group.
    assert _BARE_VALUE_NUMBER.startswith('"value"')


def test_parsed_value_keeps_written_text(spark):
    df = spark.createDataFrame([('{"value": 9.40}',)], "body string")
    parsed = df.select(F.from_json(keep_number_text(F.col("body")), "struct<value:string>"))
    assert parsed.first()[0]["value"] == "9.40"


# Made-up attribute values: nested numbers, spacing, escapes, brackets inside strings.
NESTED = [
    '{"lat": 9.40}',
    "[1.50, 2]",
    '{"value":7}',
    '{"value" : {"value": [1e2, "]"]},\n\t"b": "a \\\\ \\" } é"}',
    "[]",
    "[" * 12 + "0.10" + "]" * 12,
    "[" * 50 + '1.50, {"value": [2.0, "}"]}' + "]" * 50,
    "-0.50",
    "true",
]


@pytest.mark.parametrize("value", NESTED)
def test_nested_values_keep_their_written_text(spark, value):
    entity = f'{{"id":"e","type":"T","a":{{"type":"X","value": {value} ,"metadata":{{}}}},"value":{{"value":{value}}},"z":{{"value":2.0}}}}'
    body = f'{{"subscriptionId":"s","data":[{entity},{entity}]}}'
    raw = spark.createDataFrame(
        [(1, "t", "/", body)], "seq long, service string, service_path string, body string"
    ).withColumn("ts", F.timestamp_seconds(F.lit(0)))
    rows = attribute_rows(entities_from_raw(raw)).collect()
    found = sorted((r["pos"], r["attr_name"], r["attr_value"]) for r in rows)
    assert found == [(p, n, v) for p in (0, 1) for n, v in (("a", value), ("value", value), ("z", "2.0"))]


def test_numbers_written_as_program_code_are_no_readings(spark):
    from thermowatch.operators.readings import reading_reason

    texts = {
        "21.5": None, " -3.e2\n": None, ".5": None, "1e39": "not_finite", "NaN": "not_finite", "-Infinity": "not_finite",
        "21.5f": "not_numeric", "70d": "not_numeric", "0x1p3": "not_numeric", "": "not_numeric", "warm": "not_numeric",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", reading_reason(F.col("t")).alias("r"))
    assert {r.t: r.r for r in rows.collect()} == texts
