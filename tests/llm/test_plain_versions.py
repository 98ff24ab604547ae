"""Training-data jobs against plain Python versions of what they count, on one small made-up collection."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from repopulse.llm import archives, passages, personal, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    """Invented texts; addresses and numbers in them belong to nobody."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(n) for n in (35, 36, 60, 34, 90)]
    personal_parts = ["Ann.Lee+x@mail.example.org", "a@b", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (0)20 7946 0958", "+1 2", "é@x.de"]
    texts = [None, "", " \n\t\x0b", "é", " ", "one", "one\none\n\n\none", "😀 " * 60, "x" * 5000, "a b c " * 40, "# $ <a>|%&* [x]"]
    for _ in range(60):
        parts = [rng.choice([line(rng.randint(1, 50)), rng.choice(shared), rng.choice(personal_parts)]) for _ in range(rng.randint(1, 12))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    return [*texts, texts[-1], shared[0], shared[4] + " " + shared[4], "x" * 5000]


TEXTS = dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("collection"))
    documents = [(i, text, "en", "made up", None) for i, text in TEXTS.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in list(TEXTS)[10:]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://pages.example/{i % 7}", text) for i, text in TEXTS.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def test_quality_counts(spark, tables):
    found = {r.doc_id: r for r in quality.run_quality_rules(spark, tables).collect()}
    assert len(found) == len(TEXTS)
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        r = found[i]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_personal_data_patterns(spark, tables):
    def luhn(digits):
        doubled = [int(d) * (2 if at % 2 else 1) for at, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    digits = lambda span: re.sub(r"\D", "", span)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda span: all(int(part) <= 255 for part in span.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda span: 14 <= len(digits(span)) <= 19 and luhn(digits(span))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda span: 10 <= len(digits(span)) <= 15),
    }
    found = {r.doc_id: r for r in personal.run_personal_data(spark, tables).collect()}
    seen = Counter()
    for i, text in TEXTS.items():
        spans = [(m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (pattern, right)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if right(m[0])]
        seen.update(at for _, at, _ in spans)
        expected = [name for *_, name in sorted(spans)]
        assert found[i].base_sha256 == sha(",".join(expected)), text
        assert set(expected) <= set(found[i].spans.split(","))
    assert len(seen) == len(kinds)


def test_repeated_passages(spark, tables):
    words = {i: WORD.findall(text or "") for i, text in TEXTS.items()}
    windows = Counter(tuple(own[at : at + 35]) for own in words.values() for at in range(len(own) - 34))
    found = {r.doc_id: r for r in passages.run_drop_repeated_passages(spark, tables).collect()}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 34) if windows[tuple(own[at : at + 35])] > 1 for k in range(35)}
        kept = " ".join(word for at, word in enumerate(own) if at not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), len(gone), sha(kept))
    assert any(r.n_removed for r in found.values())


def test_archived_pages(spark, tables):
    payloads = {i: (text or "").encode() for i, text in TEXTS.items()}
    holder = {payload: i for i, payload in sorted(payloads.items())}
    found = {r.page_id: tuple(r)[1:] for r in archives.run_page_archives(spark, tables).collect()}
    expected = {}
    for i, payload in payloads.items():
        original = holder[payload] if len(payload) >= 1000 else i
        expected[i] = (len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if original == i else ("revisit", original)))
    assert found == expected and any(row[2] == "revisit" for row in found.values())
