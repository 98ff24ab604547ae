"""Secret patterns against Python's, and texts that are hard on patterns.  All texts are made up for these tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from repopulse.llm import secrets

PLAIN = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def plain_spans(text):
    found = []
    for kind, (name, pattern, group, least) in enumerate(PLAIN):
        found += [(m.start(), kind, f"{name}:{m.start()}:{m.end()}") for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(span for *_, span in sorted(found))


def scan(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in secrets.secret_scan(docs).collect()}


def test_strong_spans_equal_those_of_plain_patterns(spark):
    rng = random.Random(2)
    pieces = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "ABC123XYZ", "0123456789abcdef", "deadbeef", "é😀", "\n", "x.y-z", "hunter2"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 900))) for _ in range(150))]
    found = scan(spark, texts)
    assert {i: found[i].strong_spans for i in found} == {i: plain_spans(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "text",
    ["x:1 " + "a." * 500_000, "x:1 http://a " + "a" * 1_000_000, "0123456789abcdef01234567\n" * 40_000, "token=abcdef " * 80_000, "https" * 200_000 + "://a:"],
    ids=["dotted chain", "one word", "hash list", "settings", "long scheme"],
)
def test_a_megabyte_of_one_kind_takes_seconds(spark, text):
    start = time.monotonic()
    assert scan(spark, [text])[0].strong_spans == plain_spans(text)
    assert time.monotonic() - start < 60


def test_addresses_are_found_beside_names_and_keys(spark):
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYzEXAMPLEKEYab"
    for address in ("https://s3.example.com/x", "db.example.com:5432", "Xdb.example.com:5432", "a..b.example:80"):
        spans = scan(spark, [f"user=bob {key} {address}"])[0].spans.split(",")
        assert [span.split(":")[0] for span in spans] == ["account", "key_part", "endpoint"]
