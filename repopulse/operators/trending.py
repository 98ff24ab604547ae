"""The trending page: each window's most active repositories with what a visitor wants to see of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions.windows import slice_start, slices_of_window, windows_of_slice
from repopulse.operators.events import TOP_N, WINDOW_LENGTH, WINDOW_SLIDE, top_n_per_window
from repopulse.operators.history import with_repo_state
from repopulse.sources.keyed_table import read_current, upsert_latest

#: Accounts named beside a repository.
MOST_ACTIVE = 5
_SHOWN = {"description": "description", "language": "language", "html_url": "html_url", "stargazers_count": "stars"}
_ENTRY = ["rank", "repo", "event_count", *_SHOWN.values(), "most_active"]


def trending_entries(
    events: DataFrame,
    observations: DataFrame,
    n: int = TOP_N,
    accounts: int = MOST_ACTIVE,
    length: str = WINDOW_LENGTH,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Per window, its ``n`` most active repositories as a page shows them, one row each.

    ``events`` needs ``repo``, ``timestamp`` and ``actor``.  Description, language,
    link and stars are those last observed by the window's end; a repository never
    observed by then keeps its row with nulls.  ``most_active`` names up to
    ``accounts`` accounts with most of the repository's events in the window; events
    without an account count for the repository alone.

    Events are counted once per slice of time, repository and account.  Everything
    after that works on these counts, so a busy repository costs no more than the
    accounts active in it.
    """
    start = slice_start("timestamp", length, slide).alias("slice")
    slices = events.groupBy(start, "repo", "actor").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    span = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]

    # A repository's slices, one row each by now, meet in one task before each is put in several windows.
    # Given their number, partitions are not merged for being small: their rows are about to multiply.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_slice = slices.groupBy("slice", "repo").agg(F.sum("n").alias("n")).repartition(tasks, "repo")
    placed = per_slice.select(windows_of_slice("slice", length, slide, in_place=True).alias("w"), "repo", "n")
    counts = placed.groupBy("w", "repo").agg(F.sum("n").alias("event_count")).select(*span, "repo", "event_count")
    top = top_n_per_window(counts, n).checkpoint(eager=True)

    # Only the accounts of listed repositories are put in windows.
    listed_in = top.select("window_start", "repo", slices_of_window("window_start", length, slide).alias("slice"))
    shares = slices.where("actor is not null").join(listed_in, ["slice", "repo"])
    shares = shares.groupBy("window_start", "repo", "actor").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("window_start", "repo").orderBy(F.desc("n"), "actor"))
    leading = shares.withColumn("place", place).where(F.col("place") <= accounts).groupBy("window_start", "repo")
    active = leading.agg(F.array_sort(F.collect_list(F.struct("place", "actor")))["actor"].alias("most_active"))

    seen = observations.join(top.select(F.col("repo").alias("full_name")).distinct(), "full_name", "left_semi")
    described = with_repo_state(top, seen, "window_end", values=_SHOWN)
    listed = F.coalesce("most_active", F.array().cast("array<string>")).alias("most_active")
    entries = described.join(active, ["window_start", "repo"], "left")
    return entries.select("window_start", "window_end", *_ENTRY[:-1], listed)


def store_pages(entries: DataFrame, path: str) -> None:
    """Store one row per window that holds its whole page; a page made again replaces the earlier one."""
    page = F.array_sort(F.collect_list(F.struct(*_ENTRY))).alias("entries")
    made_at = F.lit(dt.datetime.now(dt.UTC)).alias("made_at")
    pages = entries.groupBy("window_start", "window_end").agg(page).select("*", made_at)
    upsert_latest(pages, path, ["window_start"], ["made_at"])


def read_pages(spark, path: str) -> DataFrame:
    """The entries of all stored pages, one row each."""
    return read_current(spark, path).select("window_start", "window_end", F.inline("entries"))
