"""Forecasts of each repository's activity in the coming hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.operators.hourly import BASELINE_HOURS, HOUR, hourly_counts


def forecast_activity(rows: DataFrame, baseline_hours: int = BASELINE_HOURS) -> DataFrame:
    """Per hour and repository, the events it had and the number expected from the hours before.

    The forecast lies between two plain guesses: the count of the hour before
    (``last_hour``) and the hourly mean over the baseline (``usual``).  How far it
    leans to the former is learned from all repositories over all earlier hours, by
    least squares, so nothing that happens in an hour or after it changes its forecast.

    There is a row for each repository active in the baseline before an hour, from
    the first hour with a whole baseline to the one after the last event, whose
    ``event_count`` is not known yet.  Without events there are no rows.

    A repository is one row per hour after a partial count, and what is learned is one
    row per hour, however many events there are.
    """
    hour = (F.col("hour_start").cast("long") / HOUR).cast("long").alias("hour")
    counts = hourly_counts(rows.where("timestamp is not null")).select("repo", hour, "event_count").checkpoint(eager=True)
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    coming = F.lit(last).cast("long") + 1

    # Silent hours follow each active one until the next, or until it has left the baseline.
    following = F.lead("hour").over(Window.partitionBy("repo").orderBy("hour")) - 1
    until = F.least(following, F.col("hour") + baseline_hours, coming)
    active = counts.withColumn("until", until)
    grid = active.select("repo", "event_count", F.posexplode(F.sequence("hour", "until")).alias("silent", "hour"))
    grid = grid.withColumn("event_count", F.when(F.col("silent") == 0, F.col("event_count")).otherwise(0)).drop("silent")
    past = Window.partitionBy("repo").orderBy("hour")
    known = grid.select(
        "repo",
        "hour",
        F.when(F.col("hour") < coming, F.col("event_count")).alias("event_count"),
        F.sum("event_count").over(past.rangeBetween(-baseline_hours, -1)).alias("total"),
        F.coalesce(F.sum("event_count").over(past.rangeBetween(-1, -1)), F.lit(0)).alias("last_hour"),
    ).where((F.col("total") > 0) & (F.col("hour") >= F.lit(first).cast("long") + baseline_hours))

    # Whole numbers add up to the same sums in any order.
    whole = lambda count: (F.col(count) * baseline_hours - F.col("total")).cast("decimal(18,0)")
    step, change = whole("last_hour"), whole("event_count")
    moments = known.groupBy("hour").agg(F.sum(step * change).alias("together"), F.sum(F.when(change.isNotNull(), step * step)).alias("alone"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    learned = F.try_divide(F.sum("together").over(earlier).cast("double"), F.sum("alone").over(earlier).cast("double"))
    lean = moments.select("hour", F.least(F.greatest(F.coalesce(learned, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("lean"))

    usual = F.col("total") / baseline_hours
    return known.join(lean, "hour").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "repo",
        "event_count",
        (usual + F.col("lean") * (F.col("last_hour") - usual)).alias("forecast"),
        "last_hour",
        usual.alias("usual"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the mean squared error of the forecast and of both plain guesses, over hours that are known."""
    error = lambda guess: F.avg(F.pow(F.col("event_count") - F.col(guess), 2)).alias(guess)
    return forecasts.where("event_count is not null").agg(error("forecast"), error("last_hour"), error("usual"))
