"""Secret scans: credentials that show by themselves, and weak parts that show only together.

Passwords, access keys and long hexadecimal strings are found by pattern.  A
random-looking string, an account name or a service address proves nothing
alone.  Such weak parts are linked by an interval join within a scope of nearby
characters and reported only where complementary parts occur together.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.session import checkpoint_root, table_path

#: Patterns of secrets that stand alone: kind, pattern, group that holds the value, least length of the value.
STRONG = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
#: Patterns of weak parts, likewise.  Possessive repetition (++) and a look behind the start keep long words and chains linear.
WEAK = [
    ("key_part", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}+", 0, 32),
    ("account", r"""(?i:(user|username|login|account|account_?name|client_id|access_key_id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 2, 3),
    ("endpoint", r"(?<![a-z0-9+])[a-z0-9+]++://[A-Za-z0-9._:-]++|(?<![a-z0-9-]|[a-z0-9-]\.)[a-z0-9-]++(?:\.[a-z0-9-]++)++:[0-9]{2,5}(?![0-9])", 0, 6),
]
#: What a cheap look must find in a text before its pattern is tried.
CLUE = {
    "assign": "[:=]",
    "access": "AKIA",
    "hex": "[0-9a-f]{24}",
    "key_part": "[A-Za-z0-9+/]{32}",
    "account": "[:=]",
    "endpoint": "://|[a-z0-9]:[0-9]",
}
KINDS = [kind for kind, *_ in STRONG + WEAK]
#: The part of a credential that each kind can be.
ROLE = {"assign": "secret", "access": "identifier", "hex": "secret", "key_part": "secret", "account": "identifier", "endpoint": "endpoint"}
#: Parts belong together when they start at most so many characters apart.
SCOPE = 300

#: Matches added up at once: appending to a list copies it, so long lists are built from parts.
PART = 256

_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _named(value: Column, use) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of a pattern's matches in characters, end exclusive, those with too short a value dropped.

    Splitting at the matches gives the text between them, so lengths add up to places.
    """
    matches = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("value"),
    )
    none = F.array().cast(_SPAN)

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(match["value"] >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def add_up(matches: Column) -> Column:
        def add_part(state: Column, part: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), none.alias("found"))
            sums = F.aggregate(F.slice(matches, part * PART + 1, PART), begin, step)
            return _named(sums, lambda s: F.struct(s["at"].alias("at"), F.array_append(state["parts"], s["found"]).alias("parts")))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts"))
        parts = F.sequence(F.lit(0), F.floor(F.size(matches) / PART).cast("int"))
        return F.aggregate(parts, begin, add_part, lambda state: F.flatten(state["parts"]))

    found = _named(matches, add_up)
    return F.when(text.rlike(CLUE[kind]), found).otherwise(none)


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The parts within a scope of any of the others: an interval join over cells of one scope each."""
    cells = others.select(
        *(F.col(c).alias(f"other_{c}") for c in ("id", "text_hash", "start")),
        F.explode(F.expr(f"sequence(start div {SCOPE} - 1, start div {SCOPE} + 1)")).alias("cell"),
    )
    return parts.join(
        cells,
        F.col("id").eqNullSafe(F.col("other_id"))
        & (F.col("text_hash") == F.col("other_text_hash"))
        & (F.expr(f"start div {SCOPE}") == F.col("cell"))
        & (F.abs(F.col("start") - F.col("other_start")) <= SCOPE),
        "left_semi",
    )


def linked_parts(parts: DataFrame) -> DataFrame:
    """Weak parts whose complements are near: names and keys need each other, addresses need both."""
    role = {name: parts.where(F.col("kind").isin([KINDS.index(k) for k in KINDS if ROLE[k] == name])) for name in set(ROLE.values())}
    secrets = _near(role["secret"], role["identifier"])
    identifiers = _near(role["identifier"], role["secret"])
    endpoints = _near(_near(role["endpoint"], role["identifier"]), role["secret"])
    return secrets.union(identifiers).union(endpoints).where(F.col("kind") >= len(STRONG))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of secrets per row: `id`, `text_hash`, and the arrays `strong` and `added`.

    Rows are told apart by id and text, so repeated rows and ids get their own results.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    scanned = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "id",
        F.xxhash64("text").alias("text_hash"),
        F.concat(*(_spans(text, *rule) for rule in STRONG)).alias("strong"),
        F.concat(*(_spans(text, *rule) for rule in WEAK)).alias("weak"),
    )
    scanned = scanned.checkpoint()
    parts = scanned.where(F.size("weak") > 0).select("id", "text_hash", F.inline(F.concat("strong", "weak"))).distinct()
    added = linked_parts(parts).groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    added = added.withColumnsRenamed({"id": "added_id", "text_hash": "added_hash"})
    every = scanned.join(added, F.col("id").eqNullSafe(F.col("added_id")) & (F.col("text_hash") == F.col("added_hash")), "left")
    # a key that a strong pattern covers already is not listed again
    again = lambda a: (a["kind"] == KINDS.index("key_part")) & F.exists("strong", lambda s: (s["start"] <= a["start"]) & (a["end"] <= s["end"]))
    added = F.filter(F.coalesce("added", F.array().cast(_SPAN)), lambda a: ~again(a))
    return every.select("id", "text_hash", "strong", added.alias("added"))


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text; one row per document.

    Columns: the id, a count per strong kind, `strong_spans` and `spans`, both as
    `kind:start:end` by start, comma-joined.  A null text has none.
    """
    counts = [F.expr(f"cast(size(filter(strong, s -> s.kind = {KINDS.index(kind)})) as long) n_{kind}") for kind, *_ in STRONG]
    return find_secrets(docs, id_col, text_col).select(
        F.col("id").alias(id_col), *counts, _listed(F.col("strong")).alias("strong_spans"), _listed(F.concat("strong", "added")).alias("spans")
    )


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns of `docs`, with a mark in the place of each secret."""
    spans = F.array_sort(F.concat("strong", "added"))
    found = find_secrets(docs, id_col, text_col).select("id", "text_hash", spans.alias("spans")).where(F.size("spans") > 0).distinct()
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        before = F.when(span["start"] >= state["at"], F.concat(text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], before).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    short = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    rows = docs.alias("d").join(found.alias("f"), F.col(f"d.{id_col}").eqNullSafe(F.col("f.id")) & (F.xxhash64(f"d.{text_col}") == F.col("f.text_hash")), "left")
    return rows.select(*(F.when(F.col("spans").isNotNull(), short).otherwise(text).alias(c) if c == text_col else F.col(f"d.{c}") for c in docs.columns))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents; the strong spans are given as a digest."""
    found = secret_scan(spark.read.parquet(table_path(tables_dir, "documents")))
    digest = F.sha2(F.col("strong_spans"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")
