"""Message jobs against their SQL statements, the re-encoding law and hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from repopulse.plans import message_jobs
from repopulse.schemas import TOPIC_MESSAGE
from tests.oracle import assert_same

CASES = [
    (message_jobs.run_message_rejects, message_jobs.MESSAGE_REJECTS_SQL, ()),
    (message_jobs.run_batch_counts, message_jobs.BATCH_COUNTS_SQL, ()),
    (message_jobs.run_flatten_batch, message_jobs.FLATTEN_BATCH_SQL, ("record",)),
    (message_jobs.run_project_repo, message_jobs.PROJECT_REPO_SQL, ()),
    (message_jobs.run_conform_columns, message_jobs.CONFORM_COLUMNS_SQL, ()),
    (message_jobs.run_snapshot_name, message_jobs.SNAPSHOT_NAME_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, scale, job, sql, json_cols):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), folder, sql, json_cols)


def _msgs(spark, values):
    t = dt.datetime(2024, 12, 1)
    return spark.createDataFrame(
        [(None, v, "repo-search", 0, i, t, 0) for i, v in enumerate(values)], TOPIC_MESSAGE
    )
