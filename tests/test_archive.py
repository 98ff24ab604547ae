"""CSV archive jobs: round trips, one file per snapshot, scans and the dated table."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from repopulse.schemas import SNAPSHOT, TOPIC_MESSAGE
from repopulse.streaming import ingest


# Made-up values for the test: every quoting and spacing case of the dialect.
ODD_ROWS = [
    ("a", "o/a", None, 'says "hi", twice', 1, 0, None, dt.datetime(2024, 1, 2, 3, 4, 5), None, 7),
    (" lead", "o/b", None, "trail ", None, 2, "C++", None, None, None),
    ("line", "o/c", None, "two\nlines, 日本語 🚀 back\\slash", 3, 3, "Go", None, None, 0),
    ("empty", "o/d", None, "", 4, 4, "", None, None, 1),
]


def _python_csv(rows, crlf):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    w.writerow([f.name for f in SNAPSHOT.fields])
    for r in rows:
        w.writerow(["" if v is None else (v.strftime("%Y-%m-%dT%H:%M:%SZ") if isinstance(v, dt.datetime) else v)
                    for v in r])
    return buf.getvalue()


def _made_up_messages(spark, values):
    t = dt.datetime(2024, 12, 1, 0, 0, 1)
    rows = [(None, v, "repo-search", 0, i, t + dt.timedelta(seconds=i // 2), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_messages_archived_again_in_another_batch_count_once(spark, scratch):
    msgs = _made_up_messages(spark, [b'[{"name": "a"}, {"name": "a"}]', b"{bad"])
    for _ in range(2):
        ingest.archive_batch(msgs, scratch)
    assert [r.name for r in ingest.archived_rows(spark, scratch).collect()] == ["a", "a"]
    assert ingest.archived_rejects(spark, scratch).count() == 1


def test_an_empty_message_gets_a_file_with_the_header_alone(spark, scratch):
    ingest.archive_batch(_made_up_messages(spark, [b"[]", b"{bad"]), scratch)
    (name,) = (f for f in os.listdir(f"{scratch}/snapshots") if f.startswith("stream_"))
    assert open(f"{scratch}/snapshots/{name}", encoding="utf-8").read() == _python_csv([], crlf=False)
    assert ingest.archived_rows(spark, scratch).count() == 0
