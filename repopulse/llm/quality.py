"""Quality rules: hashed n-gram likelihood ratios between trusted texts and the whole collection.

Two multinomials over hashed one- and two-word sequences are estimated, one
from trusted texts and one from every text.  A document's score is its mean log
ratio per sequence.  It stays unless the score clearly favours the raw collection.
Toxic texts can be well formed, so they are told by single words that are far more
frequent in texts labelled toxic than in trusted ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repopulse.llm.words import WordBlock, give_back_memory, mix, window_fits, window_hashes, word_blocks
from repopulse.session import table_path

BUCKETS = 1 << 14
#: Buckets of single words for the toxic rule, where one common word in a rare word's bucket would hide it.
WORD_BUCKETS = 1 << 20
#: Trusted texts used at most; the ids with the smallest hashes are taken.
TRUSTED_LIMIT = 50_000
#: How far a score may fall below zero: texts on subjects that few trusted texts treat do, a little.
TOLERANCE = 0.045
#: Standard errors by which a bucket's ratio must differ from zero before the rest counts.
SURE = 3.0
#: A word counts as toxic if so large a share of the toxic texts hold it (rarer ones tell subjects and copies, not harm)
#: and it is surely so many times as common there as in trusted texts (slight differences of common words would add up).
TOXIC_SHARE, TOXIC_TIMES = 0.02, 8
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1


def _grams(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all one- and two-word sequences of a block, and the text each is in."""
    text = block.text_of_word()
    pairs, fits = window_hashes(block.hashes, 2), window_fits(block.first, 2)
    hashes = np.concatenate([block.hashes, pairs[fits]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[: len(pairs)][fits]])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch["trusted"].to_numpy(zero_copy_only=False)
        for block in word_blocks(batch["text"]):
            grams, text = _grams(block)
            every += np.bincount(grams, minlength=BUCKETS)
            trusted += np.bincount(grams[good[block.row + text]], minlength=BUCKETS)
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(every[seen]), pa.array(trusted[seen])], ["bucket", "n_all", "n_trusted"])


def gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TRUSTED_LIMIT) -> np.ndarray:
    """Log ratio of each bucket between trusted texts and all texts.

    The collection's counts cover every text.  `trusted` holds ids of texts known
    to be good, of which at most `limit` are used.  The trusted multinomial is
    smoothed towards that of the collection, and each ratio is drawn towards zero
    by a few standard errors.  So few trusted texts do not make unseen but clean
    texts look bad, and with none all weights are zero.
    """
    sample = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(limit).withColumn("good", F.lit(True))
    flagged = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id", "left")
    counts = (
        flagged.select("text", F.coalesce("good", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_grams, "bucket long, n_all long, n_trusted long")
        .groupBy("bucket")
        .agg(F.sum("n_all"), F.sum("n_trusted"))
        .collect()  # one row per bucket
    )
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n_all, n_trusted in counts:
        every[bucket], good[bucket] = n_all, n_trusted
    background = (every + 1) / (every.sum() + BUCKETS)
    expected = good.sum() * background + 1
    ratio = np.log((good + background * BUCKETS) / (good.sum() + BUCKETS)) - np.log(background)
    return np.sign(ratio) * np.maximum(np.abs(ratio) - SURE / np.sqrt(expected), 0)


def _words_of_texts(block: WordBlock, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different words among the `wanted` buckets, as texts and buckets."""
    buckets = (block.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    at = np.flatnonzero(wanted[buckets])
    pairs = np.unique(block.text_of_word()[at] * WORD_BUCKETS + buckets[at])
    return pairs // WORD_BUCKETS, pairs % WORD_BUCKETS


def toxic_weights(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None, id_col: str = "doc_id", text_col: str = "text", limit: int = TRUSTED_LIMIT) -> np.ndarray:
    """How much each word speaks for a toxic text, in units of the evidence that outweighs how rare such texts are.

    Compared are the shares of toxic and of trusted texts that hold a word, at most
    `limit` texts of each.  Only clear cases count (see TOXIC_SHARE), or the many words
    of a large collection would add up against clean texts.  Ratios are drawn towards zero like those of `gram_weights`.
    Without toxic texts all weights are zero.
    """
    weights = np.zeros(WORD_BUCKETS)
    if toxic is None:
        return weights
    sample = lambda ids: ids.select(F.col(id_col).alias("id")).where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(limit)
    labelled = sample(trusted).withColumn("bad", F.lit(False)).union(sample(toxic).withColumn("bad", F.lit(True)))
    every = np.ones(WORD_BUCKETS, bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, WORD_BUCKETS + 1), np.int64)  # the last place counts texts
        for batch in batches:
            bad = batch["bad"].to_numpy(zero_copy_only=False).astype(int)
            for block in word_blocks(batch["text"], lower=True):
                text, bucket = _words_of_texts(block, every)
                np.add.at(n, (bad[block.row + text], bucket), 1)
                n[:, -1] += np.bincount(bad[block.row : block.row + block.texts], minlength=2)
        seen = np.flatnonzero(n.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[0, seen]), pa.array(n[1, seen])], ["bucket", "n_good", "n_bad"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(labelled), "id").select("text", "bad")
    table = found.mapInArrow(count, "bucket long, n_good long, n_bad long").groupBy("bucket").agg(F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad")).toArrow()
    good, bad = np.zeros(WORD_BUCKETS + 1), np.zeros(WORD_BUCKETS + 1)
    good[table["bucket"].to_numpy()], bad[table["bucket"].to_numpy()] = table["good"].to_numpy(), table["bad"].to_numpy()
    if not good[-1] or not bad[-1]:
        return weights
    ratio = np.log((bad + 0.5) / (bad[-1] + 1)) - np.log((good + 0.5) / (good[-1] + 1))
    expected = np.maximum((good + bad) * bad[-1] / (good[-1] + bad[-1]), 1e-9)
    surely = ratio - SURE / np.sqrt(expected)
    evidence = np.where((bad >= TOXIC_SHARE * bad[-1]) & (surely >= np.log(TOXIC_TIMES)), surely, 0)
    return evidence[:-1] / max(np.log(good[-1] / bad[-1]), 1)


def _repeated_words(block: WordBlock) -> np.ndarray:
    """Per text, the words in three-word runs that the text has more than once."""
    runs, fits = window_hashes(block.hashes, 3), window_fits(block.first, 3)
    at = np.flatnonzero(fits)
    text = block.text_of_word()
    keys = mix(runs[at] + mix(text[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(text), bool)
    for shift in range(3):
        covered[at[again] + shift] = True
    return np.bincount(text[covered], minlength=block.texts)


def _repeated_lines(block: WordBlock) -> list[int]:
    """Per text, the lines with a word that equal an earlier line."""
    data, out = block.data.tobytes(), []
    for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        lines = [line for line in data[start:end].split(b"\n") if line and not line.isspace()]
        out.append(len(lines) - len(set(lines)))
    return out


def _per_text(block: WordBlock, per_byte: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(per_byte)])[block.offsets])


def _word_chars(block: WordBlock) -> np.ndarray:
    """Per text, the characters in words: bytes of words that do not continue a character."""
    continuing = np.concatenate([[0], np.cumsum((block.data & 0xC0) == 0x80)])
    ends = block.starts + block.lengths
    chars = block.lengths - (continuing[ends] - continuing[block.starts])
    return np.bincount(block.text_of_word(), chars, minlength=block.texts).astype(np.int64)


def _toxic(block: WordBlock, against: np.ndarray) -> np.ndarray:
    text, bucket = _words_of_texts(block, against > 0)
    return np.bincount(text, against[bucket], minlength=block.texts) > 1


def _judge(block: WordBlock, weights: np.ndarray) -> dict[str, np.ndarray]:
    grams, text = _grams(block)
    size = np.maximum(np.bincount(text, minlength=block.texts), 1)
    score = np.bincount(text, weights[grams], minlength=block.texts) / size
    n_words, repeated = block.counts(), _repeated_words(block)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": _word_chars(block),
        "n_symbols": _per_text(block, _SYMBOL[block.data]),
        "n_dup_lines": np.array(_repeated_lines(block), np.int64),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "score": score,
        "kept": ~failed & (score >= -TOLERANCE),
    }


def quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TRUSTED_LIMIT, toxic: DataFrame | None = None) -> DataFrame:
    """Judge every document; one row each, with its counts, its score and whether it is kept.

    Rejected are documents under 50 words, those of whose words more than half lie
    in repeated three-word runs, those that the likelihood ratio counts as unlike
    the trusted texts, and those with the words of the texts whose ids `toxic` holds.  A null or empty text has no words and is rejected.
    Other columns of `docs` are ignored; repeated rows are judged alike.
    """
    weights = gram_weights(docs, trusted, id_col, text_col, limit)
    against = toxic_weights(docs, trusted, toxic, id_col, text_col, limit)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lower in zip(word_blocks(batch["text"]), word_blocks(batch["text"], lower=True)):
                judged = _judge(block, weights)
                judged["kept"] &= ~_toxic(lower, against)
                columns = map(pa.array, judged.values())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(block.row, block.texts), *columns], schema.names)
        give_back_memory()

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)])
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("score", "double").add("kept", "boolean")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(judge, schema)


def good_documents(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TRUSTED_LIMIT, toxic: DataFrame | None = None) -> DataFrame:
    """The rows of `docs` that `quality_rules` keeps, with all their columns and without a shuffle."""
    weights = gram_weights(docs, trusted, id_col, text_col, limit)
    against = toxic_weights(docs, trusted, toxic, id_col, text_col, limit)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = zip(word_blocks(batch[text_col]), word_blocks(batch[text_col], lower=True))
            kept = [_judge(block, weights)["kept"] & ~_toxic(lower, against) for block, lower in blocks]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch
        give_back_memory()

    return docs.mapInArrow(keep, docs.schema)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled both good and not toxic: harmful words in trusted texts would count as good ones."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def toxic_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled toxic."""
    return labels.where("toxic = 1").select("doc_id")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents against those labelled as good and not toxic."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return quality_rules(docs, trusted_ids(labels), toxic=toxic_ids(labels))
