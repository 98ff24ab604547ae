"""Inputs in forms that are easily misread: trailing text, tables in many files, local time zones, large snapshots."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repopulse.functions import json
from repopulse.session import use_utc
from repopulse.sources import responses, tables


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ('[{"a":1}] junk', None),
        ("{}{}", None),
        ("1],[2", None),
        ("", None),
        ('{"a":1,"a":2}', '{"a":2}'),
        ("null", "null"),
        (" [1] ", "[1]"),
    ],
)
def test_a_message_is_one_json_value(spark, text, value):
    use_utc(spark)
    rows = spark.createDataFrame([(text,)], "t string")
    assert json.with_parsed(rows, F.col("t")).select(F.to_json("doc")).first()[0] == value
    assert rows.select(F.to_json(json.parse(F.col("t")))).first()[0] == value


def test_every_line_of_landed_responses_gives_one_row(spark, scratch):
    use_utc(spark)
    with open(f"{scratch}/lines.json", "w") as out:
        out.write('{"poll_id":1,"fetched_at":"2024-12-01T00:00:00Z","status":200,"body":"{}"}\n[{"poll_id":2},{"poll_id":3}]\n[]\nnot json\n')
    rows = responses.scan_responses(spark, scratch).collect()
    assert sorted(row.poll_id or 0 for row in rows) == [0, 0, 0, 1]


def test_time_bounds_are_in_utc(spark):
    rows = spark.sql("select timestamp'2024-12-01 00:30:00Z' as t")
    assert tables.time_bounds(rows, "t")[0] == dt.datetime(2024, 12, 1, 0, 30, tzinfo=dt.UTC)
