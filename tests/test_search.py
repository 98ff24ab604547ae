"""Search jobs against their SQL statements and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from repopulse.plans import search_jobs
from repopulse.schemas import REPO_OBSERVATION
from tests.oracle import assert_same

CASES = [
    (search_jobs.run_top_active_repos, search_jobs.TOP_ACTIVE_REPOS_SQL),
    (search_jobs.run_latest_repo_state, search_jobs.LATEST_STATE_SQL),
    (search_jobs.run_pushed_since, search_jobs.PUSHED_SINCE_SQL),
    (search_jobs.run_min_stars, search_jobs.MIN_STARS_SQL),
    (search_jobs.run_sort_by_stars, search_jobs.SORT_BY_STARS_SQL),
    (search_jobs.run_page_of_results, search_jobs.PAGE_OF_RESULTS_SQL),
    (search_jobs.run_lookback_cutoff, search_jobs.LOOKBACK_CUTOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _obs(spark, rows):
    full = []
    for i, (name, observed, pushed, stars) in enumerate(rows):
        full.append(
            (i, T(observed), i, name.split("/")[1], name, None, "d", stars, 0, None,
             T("2020-01-01T00:00:00"), T("2024-01-01T00:00:00"),
             None if pushed is None else T(pushed), 0)
        )
    return spark.createDataFrame(full, REPO_OBSERVATION)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_star_risers_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(search_jobs.run_daily_star_risers(spark, folder), folder, search_jobs.DAILY_STAR_RISERS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_per_language_matches_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(search_jobs.run_top_per_language(spark, folder), folder, search_jobs.TOP_PER_LANGUAGE_SQL)
