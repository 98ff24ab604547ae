"""Activity events from the event topic: decoding, quarantine and windowed counts.

An event is a message whose value is valid UTF-8 text parsing as a JSON
object with a string ``repo.name``.  Its time is the message timestamp unless a
job asks for the event's own ``created_at``.  Counts group by the repository
name exactly as sent; a redelivered message counts again.

Every count is a partial aggregate: each task reduces its events to one row
per key before the shuffle, so a repository carrying a large share of all
events costs one row per task rather than one overloaded task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import json as J
from repopulse.functions.windows import slice_start, windows_of_slice

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "2 minutes"
TOP_N = 10


def unreadable_reason() -> Column:
    """Why a parsed message is not a JSON object (callers may add further cases); else null."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8("value"), F.lit("invalid_utf8"))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(~J.is_object(F.col("doc")), F.lit("not_object"))
    )


def checked(messages: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed value), ``repo`` and ``reason`` (null for countable events)."""
    staged = J.with_parsed(messages, J.utf8_text(F.col("value")))
    repo = J.text_field(F.col("doc"), "$.repo.name")
    reason = unreadable_reason().when(F.col("repo").isNull(), F.lit("no_repo"))
    return staged.withColumn("repo", repo).withColumn("reason", reason)


def event_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be counted, with the first failing check as reason."""
    return (
        checked(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "reason", "value")
    )


def countable(
    messages: DataFrame, with_created_at: bool = False, with_details: bool = False
) -> DataFrame:
    """Countable events: message key columns, ``timestamp``, ``repo``; optionally
    ``created_at``, and ``event_type`` and ``actor`` (text fields, null when absent)."""
    rows = checked(messages).where(F.col("reason").isNull())
    cols = [F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("repo")]
    if with_created_at:
        cols.append(J.time_field(F.col("doc"), "$.created_at").alias("created_at"))
    if with_details:
        cols.append(J.text_field(F.col("doc"), "$.type").alias("event_type"))
        cols.append(J.text_field(F.col("doc"), "$.actor.login").alias("actor"))
    return rows.select(*cols)


def event_decode(messages: DataFrame) -> DataFrame:
    """Typed events from every message that is a UTF-8 JSON object."""
    rows = J.with_parsed(messages, J.utf8_text(F.col("value"))).where(J.is_object(F.col("doc")))
    d = F.col("doc")
    return rows.select(
        "partition",
        "offset",
        F.col("timestamp").alias("msg_ts"),
        J.text_field(d, "$.id").alias("event_id"),
        J.text_field(d, "$.type").alias("event_type"),
        J.text_field(d, "$.repo.name").alias("repo"),
        J.long_field(d, "$.repo.id").alias("repo_id"),
        J.text_field(d, "$.actor.login").alias("actor"),
        J.time_field(d, "$.created_at").alias("ts"),
    )


def archivable(messages: DataFrame) -> DataFrame:
    """Every message with its event's fields and ``reason``, which is null if it has an id to be archived by."""
    rows = J.with_parsed(messages, J.utf8_text(F.col("value")))
    d = F.col("doc")
    event_id = J.text_field(d, "$.id")
    return rows.select(
        F.to_date("timestamp").alias("arrival_date"),
        event_id.alias("event_id"),
        J.text_field(d, "$.type").alias("event_type"),
        J.text_field(d, "$.repo.name").alias("repo"),
        J.long_field(d, "$.repo.id").alias("repo_id"),
        J.text_field(d, "$.actor.login").alias("actor"),
        J.time_field(d, "$.created_at").alias("created_at"),
        F.col("timestamp").alias("arrived_at"),
        "partition",
        "offset",
        "value",
        unreadable_reason().when(event_id.isNull(), F.lit("no_id")).alias("reason"),
    )


def events_per_repo(events: DataFrame) -> DataFrame:
    """Event count per repository."""
    return events.groupBy("repo").agg(F.count(F.lit(1)).alias("event_count"))


def sliding_counts(
    events: DataFrame,
    time_col: str = "timestamp",
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Event count per repository in epoch-aligned windows [start, start + length).

    Events are counted per slice first and the slices added up per window, so an
    event is one row before the shuffle however many windows overlap.
    """
    slices = events.groupBy(slice_start(time_col, length, slide).alias("slice"), "repo").agg(
        F.count(F.lit(1)).alias("slice_count")
    )
    w = windows_of_slice("slice", length, slide)
    counts = slices.groupBy(w.alias("w"), "repo").agg(F.sum("slice_count").alias("event_count"))
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "repo",
        "event_count",
    )


def rank_order() -> list[Column]:
    """Most events first, ties by repository name ascending by code point."""
    return [F.col("event_count").desc(), F.col("repo").asc()]


def top_n_per_window(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most active repositories of each window, ranked 1..n.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which trims each
    task's rows to ``n`` per window before the shuffle by window.
    """
    w = Window.partitionBy("window_start").orderBy(*rank_order())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("window_start", "window_end", "repo", "event_count", F.col("rank").cast("int"))
    )


#: Repositories a window's sketch can hold counts for; the error stays below a thousandth of the window's events.
TOP_ITEMS_TRACKED = 10_000
#: Binary logarithm of the names a distinct-count sketch keeps: exact up to 16,384, then within about 1 %.
DISTINCT_LOG_SIZE = 14


def approx_top_n_per_window(
    events: DataFrame, n: int = TOP_N, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """About the ``n`` most active repositories per window, for feeds too large to count exactly.

    Each task keeps one heavy-hitter sketch per slice of time.  Only sketches are
    shuffled, never one row per repository, and the sketches of a window's slices
    are merged.  Counts are off by less than a thousandth of the window's events.
    """
    sketch = F.expr(f"approx_top_k_accumulate(repo, {TOP_ITEMS_TRACKED})")
    slices = events.groupBy(slice_start("timestamp", length, slide).alias("slice")).agg(sketch.alias("sketch"))
    merged = slices.groupBy(windows_of_slice("slice", length, slide).alias("w")).agg(
        F.expr("approx_top_k_combine(sketch)").alias("sketch")
    )
    found = F.expr(f"approx_top_k_estimate(sketch, {n})")
    ranked = F.array_sort(F.transform(found, lambda f: F.struct((-f["count"]).alias("less"), f["item"].alias("repo"))))
    return merged.select("w", F.posexplode(ranked).alias("pos", "found")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "found.repo",
        (-F.col("found.less")).alias("event_count"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def approx_active_repos_per_window(
    events: DataFrame, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> DataFrame:
    """About how many repositories were active in each window, and exactly how many events it holds.

    Distinct-count sketches are made per slice of time and merged per window, so
    no row per repository is shuffled.
    """
    slices = events.groupBy(slice_start("timestamp", length, slide).alias("slice")).agg(
        F.theta_sketch_agg("repo", DISTINCT_LOG_SIZE).alias("sketch"), F.count(F.lit(1)).alias("slice_count")
    )
    merged = slices.groupBy(windows_of_slice("slice", length, slide).alias("w")).agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", DISTINCT_LOG_SIZE)).cast("long").alias("active_repos"),
        F.sum("slice_count").alias("event_count"),
    )
    return merged.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "active_repos", "event_count")


def trending_messages(top: DataFrame, topic: str) -> DataFrame:
    """One JSON message per ranked row, keyed by the window end as UTF-8 text."""
    fmt = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    end_text = F.date_format("window_end", fmt)
    value = F.to_json(
        F.struct(
            F.date_format("window_start", fmt).alias("window_start"),
            end_text.alias("window_end"),
            F.col("repo"),
            F.col("event_count"),
            F.col("rank"),
        )
    )
    return top.select(
        F.encode(end_text, "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


TRENDING_VALUE = (
    "struct<window_start: string, window_end: string, repo: string, "
    "event_count: bigint, rank: int>"
)


def decode_trending(messages: DataFrame) -> DataFrame:
    """Ranked rows back from trending messages; undecodable ones are skipped.

    Repeated messages carry equal values, so one row per (window_end, rank)
    is kept.
    """
    row = F.from_json(J.utf8_text(F.col("value")), TRENDING_VALUE)
    parse = "yyyy-MM-dd'T'HH:mm:ssX"
    decoded = messages.select(row.alias("r")).select(
        F.try_to_timestamp("r.window_start", F.lit(parse)).alias("window_start"),
        F.try_to_timestamp("r.window_end", F.lit(parse)).alias("window_end"),
        F.col("r.repo").alias("repo"),
        F.col("r.event_count").alias("event_count"),
        F.col("r.rank").alias("rank"),
    )
    complete = decoded.where(
        F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
        & F.col("repo").isNotNull()
        & F.col("event_count").isNotNull()
        & F.col("rank").isNotNull()
    )
    return complete.dropDuplicates(["window_end", "rank"])


def language_share(counts: DataFrame, languages: DataFrame) -> DataFrame:
    """Per window, the events of each repository language and their share of the window.

    ``counts`` holds one row per (window, repository) with ``event_count``
    (``sliding_counts``), so a repository with a large share of all events is
    a single row per window before the join.  ``languages`` holds one row per
    repository (``full_name``, ``language``).  Events of repositories without a
    known language count under a null language.  Columns: ``window_start``,
    ``window_end``, ``language``, ``event_count``, ``share`` and ``rank``
    (most events first, then language, null last).

    The join is keyed by repository; adaptive execution broadcasts the
    language table when its measured size is small and shuffles both sides
    otherwise.  The per-window total and rank run over at most one row per
    language and window.
    """
    langs = languages.select(F.col("full_name").alias("repo"), "language")
    per_language = (
        counts.join(langs, "repo", "left")
        .groupBy("window_start", "window_end", "language")
        .agg(F.sum("event_count").alias("event_count"))
    )
    window = Window.partitionBy("window_start")
    ordered = window.orderBy(F.col("event_count").desc(), F.col("language").asc_nulls_last())
    return per_language.select(
        "window_start",
        "window_end",
        "language",
        "event_count",
        (F.col("event_count") / F.sum("event_count").over(window)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


BOT_SUFFIX = "[bot]"


def event_type_mix(
    events: DataFrame,
    time_col: str = "timestamp",
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Per sliding window, the events of each type and their share of the window.

    ``events`` needs ``event_type`` (``countable(..., with_details=True)``);
    events without a type count under a null type.  The count is a partial
    aggregate per (window, type); the share's per-window total runs over at
    most one row per type.
    """
    w = F.window(time_col, length, slide)
    counts = events.groupBy(w.alias("w"), "event_type").agg(F.count(F.lit(1)).alias("event_count"))
    window = Window.partitionBy("w")
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "event_type",
        "event_count",
        (F.col("event_count") / F.sum("event_count").over(window)).alias("share"),
    )


def by_people(events: DataFrame) -> DataFrame:
    """Events whose actor is not an automated ``[bot]`` account (a missing actor counts)."""
    return events.where(~F.coalesce(F.col("actor").endswith(F.lit(BOT_SUFFIX)), F.lit(False)))


def bot_activity(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per repository and UTC day, all events, those by automated accounts, and their share.

    An automated account is an actor login ending in ``[bot]``.  ``events``
    needs ``actor`` (``countable(..., with_details=True)``).  Both counts come
    from one partial aggregate, so a repository with a large share of all
    events is reduced in every task before the shuffle.
    """
    is_bot = F.coalesce(F.col("actor").endswith(F.lit(BOT_SUFFIX)), F.lit(False))
    counts = events.groupBy("repo", F.to_date(time_col).alias("day")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(is_bot).alias("bot_event_count"),
    )
    return counts.withColumn("bot_share", F.col("bot_event_count") / F.col("event_count"))
