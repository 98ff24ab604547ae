"""Line dedup against plain versions, on small texts made up for these tests and on stored documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from repopulse.llm import lines
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, n_lines long, key int, places string"  # clashing names on purpose
BLANK = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plain(texts, min_docs, min_chars=1):
    docs = Counter(key for text in texts for key in {key_of(line) for line in (text or "").split("\n")} if len(key) >= min_chars)
    out = []
    for text in texts:
        own = (text or "").split("\n")
        kept = [line for line in own if docs[key_of(line)] < min_docs]
        out.append((len(own), len(own) - len(kept), text if text is None else "\n".join(kept)))
    return out


def made_up(n=300):
    rng = random.Random(1)
    pool = ["Menu", " menu\t", "MENU\r", "Über uns", "über uns", "", "  ", " menu", "x" * 30_000, "é", "éé"] + [f"line {i}" for i in range(150)]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 25))) for _ in range(n)]
    return [None, "", "\n", "\n\n \n", "menu\nmenu", *texts]


@pytest.mark.parametrize("hot_lines", [100_000, 1])  # all shared lines known to every task, then all looked up in shards
@pytest.mark.parametrize(("min_docs", "min_chars"), [(10, 1), (25, 2)])
def test_shared_lines_go_and_others_stay(spark, monkeypatch, hot_lines, min_docs, min_chars):
    monkeypatch.setattr(lines, "HOT_LINES", hot_lines)
    monkeypatch.setattr(lines, "SHARD_LINES", 300)
    texts = made_up()
    docs = spark.createDataFrame([(i, text, 0, 1, "x") for i, text in enumerate(texts)], SCHEMA).repartition(4)
    short = lines.drop_shared_lines(docs, min_docs=min_docs, min_chars=min_chars)
    assert short.columns == ["doc_id", "text", "key", "places", "n_lines", "n_dropped"]
    assert [(r.n_lines, r.n_dropped, r.text) for r in sorted(short.collect(), key=lambda r: r.doc_id)] == plain(texts, min_docs, min_chars)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb", 0, 1, "x")] * 9 + [(1, "b", 0, 1, "x")], SCHEMA)
    assert sorted((r.text, r.n_dropped) for r in lines.drop_shared_lines(docs).collect()) == [("", 1)] + [("a", 1)] * 9
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_its_own_hashes_without_gaps():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 5000):
        hashes = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        again = lines.PerfectHash.from_bytes(*lines.PerfectHash.build(hashes).to_bytes())
        assert sorted(again.number(hashes).tolist()) == list(range(len(hashes)))
        assert again.number(rng.integers(0, 2**63, 100).astype(np.uint64)).max() < max(1, len(hashes))


def test_stored_documents_match_the_sql(spark, data_root):
    for tables in ("sf0.01", "odd"):
        folder = f"{data_root}/{tables}"
        assert_same(lines.run_drop_shared_lines(spark, folder), folder, lines.SHARED_LINES_SQL)
