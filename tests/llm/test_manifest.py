"""Merkle manifests against a plain recursive version, on small tables made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from repopulse.llm.manifest import folded_root, merkle_proofs, row_digest

SCHEMA = "doc_id long, lang string, text string, root string, tree int, lo string"  # clashing names on purpose


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root of a list of digests, and each one's siblings from the bottom up."""
    paths, owners, level = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(level) > 1:
        above, above_owners = [], []
        for i in range(0, len(level), 2):
            run = level[i : i + 2]
            for k, _ in enumerate(run):
                for leaf in owners[i + k]:
                    paths[leaf] += run[:k] + run[k + 1 :]
            above.append(sha(*run))
            above_owners.append(sum(owners[i : i + 2], []))
        level, owners = above, above_owners
    return level[0], paths


def rows_of(spark, counts):
    rows = [(i, lang, None if i % 9 == 4 else f"é {i}", None, i, "x") for lang, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))


@pytest.mark.parametrize("counts", [{"en": 1}, {None: 5, "": 1, "b": 3, "a": 2}, {"en": 700, "de": 257, None: 256, "ü": 1}])
def test_proofs_equal_those_of_a_plain_tree(spark, counts):
    found = merkle_proofs(rows_of(spark, counts), "lang", "doc_id").withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == sum(counts.values())
    langs = sorted(counts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([r.leaf for r in sorted((r for r in found if r.lang == lang), key=lambda r: r.doc_id)]) for lang in langs}
    root, over = plain_tree([trees[lang][0] for lang in langs])
    for r in found:
        subroot, paths = trees[r.lang]
        siblings = "".join(step.left + step.right for step in r.proof)
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert siblings == "".join(paths[r.doc_id] + over[langs.index(r.lang)])


def test_digest_of_a_row(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(row_digest(*map(F.col, "abc"))).first()
    assert row[0] == sha("2:12-2:é")


def test_changed_rows_fail_and_repeated_rows_pass(spark):
    rows = rows_of(spark, {"en": 20}).union(rows_of(spark, {"en": 20}))
    proved = merkle_proofs(rows, "lang", "doc_id")
    assert proved.where(folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 40
    assert proved.where(folded_root(row_digest(F.lit(1)), F.col("proof")) == F.col("root")).count() == 0


def test_nulls_and_empty_tables(spark):
    rows = rows_of(spark, {"en": 3})
    assert merkle_proofs(rows.limit(0), "lang", "doc_id").count() == 0
    blank = rows.select(*(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes))
    proved = merkle_proofs(blank, "lang", "doc_id").collect()
    assert len(proved) == 3 and len({r.root for r in proved}) == 1
