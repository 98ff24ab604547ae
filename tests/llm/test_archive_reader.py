"""The archive reader on records that this test makes up, whole and damaged."""

from __future__ import annotations

import time
import zlib

from repopulse.llm import archives


def record(number: int, body: bytes = b"text") -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def ids(rows):
    return [row["record_id"].rpartition(":")[2] for row in rows if "record_id" in row]


def test_a_member_may_hold_many_records():
    whole = zlib.compress(b"".join(record(i) for i in range(5)), wbits=31)
    after = zlib.compress(record(5), wbits=31)
    rows = list(archives.salvage(whole + after))
    assert ids(rows) == list("012345") and not any("problem" in row for row in rows)
    assert [(row["offset"], row["length"]) for row in rows] == [(0, len(whole))] * 5 + [(len(whole), len(after))]


def test_only_the_bad_part_of_a_member_is_lost():
    wrong = record(1).replace(b"Content-Length: 4", b"Content-Length: 9")  # deliberate damage for the test
    rows = list(archives.salvage(zlib.compress(record(0) + wrong + record(2), wbits=31)))
    assert ids(rows) == ["0", "2"] and [row["problem"] for row in rows if "problem" in row] == ["wrong length"]


def test_members_without_records_are_gaps():
    other = zlib.compress(b"not an archive", wbits=31)
    rows = list(archives.salvage(record(0) + other + record(1)))
    assert ids(rows) == ["0", "1"]
    assert [(row["offset"], row["length"]) for row in rows if "problem" in row] == [(len(record(0)), len(other))]
    assert list(archives.salvage(b"")) == [] == list(archives.salvage(zlib.compress(b"", wbits=31)))


def test_long_uncompressed_archives_take_linear_time():
    start = time.perf_counter()
    assert len(ids(archives.salvage(record(7, b"x" * 1000) * 40_000))) == 40_000
    assert time.perf_counter() - start < 15
