"""What a counting stream leaves out: messages skipped as unreadable or undated, and late rows.

Spark keeps only the latest progress updates of a query.  A listener adds up all of
them, so totals are complete however long the query runs, and logs what each
micro-batch left out.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

#: Name under which streams observe ``messages``, ``skipped`` and ``untimed``.
METRICS = "event_messages"

log = logging.getLogger(__name__)


class FeedTotals(StreamingQueryListener):
    """Totals per run of a query: ``messages``, ``skipped``, ``untimed`` and ``late``.

    ``late`` counts rows that reached an aggregation behind the watermark.  Events of
    one window and key that a task has added up are one such row.
    """

    def __init__(self) -> None:
        self.by_run: dict[str, Counter] = {}

    def onQueryStarted(self, event) -> None:
        self.by_run.setdefault(str(event.runId), Counter())

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        row = progress.observedMetrics.get(METRICS)
        counts = Counter({name: int(row[name] or 0) for name in ("messages", "skipped", "untimed")} if row else {})
        counts["late"] = sum(op.numRowsDroppedByWatermark or 0 for op in progress.stateOperators)
        self.by_run.setdefault(str(progress.runId), Counter()).update(counts)
        if counts["skipped"] or counts["untimed"] or counts["late"]:
            log.warning(
                "batch %s of %s: of %s messages %s skipped, %s without a time; %s late rows dropped",
                progress.batchId, progress.name or progress.id, *(counts[n] for n in ("messages", "skipped", "untimed", "late")),
            )

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        log.info("run %s ended: %s", event.runId, dict(self.by_run.get(str(event.runId), {})))


_watched: dict[str, FeedTotals] = {}


def watch(spark: SparkSession) -> FeedTotals:
    """The session's totals, registered with its streams on first use."""
    application = spark.sparkContext.applicationId
    if application not in _watched:
        _watched[application] = FeedTotals()
        spark.streams.addListener(_watched[application])
    return _watched[application]


def totals(query: StreamingQuery) -> dict[str, int]:
    """What a query has read and left out so far; updates arrive shortly after each micro-batch."""
    return dict(next((t.by_run[str(query.runId)] for t in _watched.values() if str(query.runId) in t.by_run), {}))
