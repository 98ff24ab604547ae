"""Personal data: exact patterns, and a linear-chain conditional random field for what they miss.

E-mail and network addresses, payment cards and international phone numbers have
patterns.  A small model over word shapes adds data written in other ways, such as
national phone numbers.  It is trained on the driver from a short labelled list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.personal_examples import LINES
from repopulse.llm.words import WordBlock, word_blocks
from repopulse.session import table_path

KINDS = ["email", "ip", "card", "phone"]
#: Kinds of the spans that the model adds.
LIKELY = [f"likely_{kind}" for kind in KINDS]
#: "O" is ordinary text; B and I begin and continue personal data.
LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\t-\r\xa0\u2007\u202f]+")  # no-break spaces part words too
_EDGE = ".,;:!?\"'<>[]{}"

_CLUE = np.zeros(256, bool)  # bytes without which a word is never personal data
_CLUE[[*range(48, 58), 64]] = True

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from each @ outwards, so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_card(text: str) -> bool:
    """Whether the digits of a text, whatever parts them, make a card number."""
    digits = re.sub("[^0-9]", "", text)
    return 14 <= len(digits) <= 19 and _luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Personal data that follows a pattern: (start, kind, end) in characters, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def shape(word: str) -> str:
    """A word's pattern: d for digits, a and A for letters, with the length of each run of digits."""
    kinds = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word[:40])
    kinds = re.sub(r"([aA])\1+", r"\1", kinds)
    return re.sub(r"\d+", lambda m: f"d{min(len(m[0]), 17)}", kinds)


def features(words: list[str], i: int) -> list[str]:
    """What the model sees of word i: its own shape, those beside it and some properties."""
    word = words[i].strip(_EDGE)
    own = shape(word)
    before = shape(words[i - 1].strip(_EDGE)) if i else "^"
    after = shape(words[i + 1].strip(_EDGE)) if i + 1 < len(words) else "$"
    digits = sum(c.isdigit() for c in word)
    plain = not re.search(r"[^\d().+-]", word)
    return [
        "always",
        f"shape {own}",
        f"marks {re.sub(r'[^@.:()+/=-]', '', word)[:6]} {plain}",
        f"digits {min(digits, 20)} {plain}",
        f"before {before if 'd' in before else ''} {own}",
        f"after {after if 'd' in after else ''} {own}",
        f"account {bool(re.fullmatch(r'[^@]+@[^@]+', word))}",
    ]


@dataclass
class ChainModel:
    """A linear-chain conditional random field: a weight per feature and label, and per pair of labels."""

    index: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, len(LABELS))))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((len(LABELS), len(LABELS))))

    def scores(self, words: list[str], i: int) -> np.ndarray:
        return self.weights[[self.index[f] for f in features(words, i) if f in self.index]].sum(axis=0)

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of every chain of word scores, all chains one step at a time.

        Chains stand between ordinary words, so they start and end next to an O.
        """
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        sizes = np.array([len(chains[i]) for i in order])
        if not len(sizes):
            return []
        best = np.zeros((len(order), len(LABELS))) + self.moves[0]
        back: list[np.ndarray] = []
        for step in range(sizes[0]):
            live = int(np.searchsorted(-sizes, -step, "left"))
            here = np.stack([chains[i][step] for i in order[:live]])
            if step:
                ways = best[:live, :, None] + self.moves
                back.append(ways.argmax(axis=1))
                best[:live] = ways.max(axis=1) + here
            else:
                best += here
        out: list[np.ndarray] = [np.zeros(0, int)] * len(order)
        for row, i in enumerate(order):
            label = int((best[row] + self.moves[:, 0]).argmax())
            path = [label]
            for step in range(sizes[row] - 2, -1, -1):
                label = int(back[step][row, label])
                path.append(label)
            out[i] = np.array(path[::-1])
        return out


def read_labelled(line: str) -> tuple[list[str], list[int]]:
    """Words and labels of a line in which `<kind|text>` marks personal data."""
    words, labels = [], []
    for kind, marked, plain in re.findall(r"<(\w+)\|([^>]*)>|([^<]+)", line):
        for i, word in enumerate((marked or plain).split()):
            if not i and plain and labels and not plain[0].isspace():
                words[-1] += word  # punctuation after marked text
                continue
            words.append(word)
            labels.append(LABELS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
    return words, labels


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(lines: Iterable[str] = LINES, steps: int = 300, rate: float = 0.1, penalty: float = 0.01) -> ChainModel:
    """Fit the model to labelled lines by gradient steps on their penalised likelihood.

    All lines are handled together, padded to the longest, so time depends on the
    number of steps and the longest line.
    """
    data = [read_labelled(line) for line in lines]
    model = ChainModel()
    for words, _ in data:
        for i in range(len(words)):
            for name in features(words, i):
                model.index.setdefault(name, len(model.index))
    longest, labels = max(len(words) for words, _ in data), len(LABELS)
    seen = np.zeros((len(data), longest, len(model.index)))
    truth, real = np.zeros((len(data), longest), int), np.zeros((len(data), longest), bool)
    for row, (words, marks) in enumerate(data):
        truth[row, : len(words)], real[row, : len(words)] = marks, True
        for i in range(len(words)):
            seen[row, i, [model.index[f] for f in features(words, i)]] = 1
    target = np.eye(labels)[truth] * real[..., None]
    pair = real[:, 1:, None, None]
    target_moves = (target[:, :-1, :, None] * target[:, 1:, None, :]).sum(axis=(0, 1))
    model.weights = np.zeros((len(model.index), labels))
    momentum = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.weights, model.moves)]
    for step in range(1, steps + 1):
        scores = seen @ model.weights
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, longest):
            moved = _sum_exp(ahead[:, i - 1, :, None] + model.moves, 1) + scores[:, i]
            ahead[:, i] = np.where(real[:, i, None], moved, ahead[:, i - 1])
        for i in range(longest - 2, -1, -1):
            moved = _sum_exp(model.moves + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
            behind[:, i] = np.where(real[:, i + 1, None], moved, 0)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        expected = np.exp(np.minimum(ahead + behind - total, 0)) * real[..., None]
        both = ahead[:, :-1, :, None] + model.moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None]
        expected_moves = (np.exp(np.minimum(both, 0)) * pair).sum(axis=(0, 1))
        slopes = (np.einsum("rif,ril->fl", seen, target - expected) - penalty * model.weights, target_moves - expected_moves - penalty * model.moves)
        for weights, slope, (mean, square) in zip((model.weights, model.moves), slopes, momentum):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def _chains(text: str) -> Iterator[list[re.Match]]:
    """Runs of neighbouring words that hold a digit or an @, each with the ordinary word before and after."""
    run: list[re.Match] = []
    last = None
    for word in _WORD.finditer(text):
        if any(c in "0123456789@" for c in word[0]):
            run = run or [last]
            run.append(word)
        elif run:
            yield [*run, word]
            run = []
        last = word
    if run:
        yield [*run, None]


def model_spans(texts: list[str], taken: list[list[Span]], model: ChainModel) -> list[list[Span]]:
    """Spans that the model finds in each text beside those already taken.

    Words without a digit or an @ can only be ordinary, so they cut a text into
    short chains that are decoded independently and in one batch.  Card numbers must
    also pass their checksum.
    """
    chains = [(i, run) for i, text in enumerate(texts) for run in _chains(text)]
    scores = []
    for _, run in chains:
        words = [word[0] if word else "" for word in run]
        first, last = (0 if run[0] else 1), (len(words) if run[-1] else len(words) - 1)
        words = words[first:last]
        scores.append(np.stack([model.scores(words, k - first) for k in range(1, len(run) - 1)]))
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), labels in zip(chains, model.decode(scores)):
        words, k = run[1:-1], 0
        while k < len(words):
            if not labels[k]:
                k += 1
                continue
            kind, end = (labels[k] - 1) // 2, k + 1
            while end < len(words) and labels[end] == 2 * kind + 2:
                end += 1
            start_at = words[k].start() + len(words[k][0]) - len(words[k][0].lstrip(_EDGE))
            end_at = words[end - 1].start() + len(words[end - 1][0].rstrip(_EDGE))
            valid = KINDS[kind] != "card" or _is_card(texts[i][start_at:end_at])
            if valid and start_at < end_at and not any(start < end_at and start_at < stop for start, _, stop in taken[i]):
                found[i].append((start_at, len(KINDS) + int(kind), end_at))
            k = end
    return found


def _texts_with_clues(block: WordBlock) -> np.ndarray:
    clues = np.concatenate([[0], np.cumsum(_CLUE[block.data])])[block.offsets]
    return np.flatnonzero(np.diff(clues))


def listed(spans: list[Span]) -> str:
    names = KINDS + LIKELY
    return ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: ChainModel | None = None) -> DataFrame:
    """Find personal data in every text; one row per document.

    Columns: the id, a count per kind, `pattern_spans` and `spans`, both as
    `kind:start:end` by start, comma-joined, in characters with exclusive ends.
    `spans` adds what the model finds beside the patterns.  A null text has none;
    repeated rows are treated alike and other columns ignored.
    """
    model = model or train()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                rows = _texts_with_clues(block)
                texts = batch["text"].slice(block.row, block.texts).take(pa.array(rows)).to_pylist()
                base = [pattern_spans(text) for text in texts]
                more = model_spans(texts, base, model)
                counts = np.zeros((len(KINDS), block.texts), np.int64)
                strong, every = [""] * block.texts, [""] * block.texts
                for row, spans, added in zip(rows.tolist(), base, more):
                    strong[row], every[row] = listed(spans), listed(spans + added)
                    for _, kind, _ in spans:
                        counts[kind, row] += 1
                columns = [batch["id"].slice(block.row, block.texts), *map(pa.array, counts), pa.array(strong, pa.string()), pa.array(every, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    schema = schema.add("pattern_spans", "string").add("spans", "string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(find, schema)


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all documents; the pattern spans are given as a digest."""
    found = personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    digest = F.sha2(F.col("pattern_spans"), 256).alias("base_sha256")
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), digest, "spans")
