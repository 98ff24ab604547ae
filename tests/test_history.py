"""Repository histories and states at past times, against plain versions on made-up observations."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from repopulse.operators import history
from repopulse.plans import history_jobs
from repopulse.schemas import REPO_OBSERVATION
from repopulse.session import checkpoint_root
from tests.oracle import assert_same

START = dt.datetime(2024, 12, 1, tzinfo=dt.UTC)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def observations(spark, n=400):
    """Made-up observations of a busy and a quiet repository, some at equal times, in random order of arrival."""
    rng, rows = random.Random(4), []
    for seq in range(n):
        name = "a/busy" if rng.random() < 0.9 else "a/quiet"
        row = dict.fromkeys(REPO_OBSERVATION.names)
        row |= {"seq": seq, "full_name": name, "observed_at": at(rng.randrange(0, 3000, 7))}
        row |= {"stargazers_count": rng.choice([None, 0, 1]), "language": rng.choice([None, "", "C"])}
        rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, REPO_OBSERVATION)


@pytest.mark.parametrize("slice_length", [60 * 10**6, 10**12])
def test_events_get_the_state_of_their_moment(spark, slice_length):
    checkpoint_root(spark)
    obs = observations(spark)
    rng = random.Random(6)
    times = [None, at(0), at(-5), *(at(rng.randrange(3100)) for _ in range(300))]
    rows = [(i, rng.choice(["a/busy", "a/quiet", "a/unseen"]), t) for i, t in enumerate(times)]
    found = history.with_repo_state(spark.createDataFrame(rows, "id int, repo string, created_at timestamp"), obs, slice_length=slice_length)
    assert found.columns == ["id", "repo", "created_at", "state_observed_at", "stars", "language"]
    seen = obs.withColumn("us", F.unix_micros("observed_at")).collect()
    got = {r.id: (r.state_observed_at, r.stars, r.language) for r in found.collect()}
    assert len(got) == len(rows)
    for i, repo, t in rows:
        before = [o for o in seen if t is not None and o.full_name == repo and o.us <= int(t.timestamp()) * 10**6]
        last = max(before, key=lambda o: (o.us, o.seq), default=None)
        assert got[i] == ((last.observed_at, last.stargazers_count, last.language) if last else (None, None, None))


def test_late_and_repeated_observations_change_nothing(spark):
    obs = observations(spark)
    again = obs.union(obs.withColumn("seq", F.col("seq") + 10_000)).orderBy(F.desc("seq"))
    assert sorted(map(str, history.repo_history(again).collect())) == sorted(map(str, history.repo_history(obs).collect()))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_tables_match_the_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(history_jobs.run_repo_history(spark, folder), folder, history_jobs.REPO_HISTORY_SQL)
    assert_same(history_jobs.run_events_with_repo_state(spark, folder), folder, history_jobs.EVENTS_WITH_REPO_STATE_SQL)
