"""Tests for fitting, early stopping, saving and scoring a single classifier."""

import random
import time
from contextlib import closing
from dataclasses import replace
from threading import Event

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from caseloom.frames import iter_with_prefetch, local_frame
from caseloom.learning.features import FeatureRoles, build_training_frame
from caseloom.operators.auc import roc_auc
from caseloom.sinks.tables import Table
from tests.helpers import INF, NAN, assert_rows

CASE_SCHEMA = (
    "case_id long, target int, amount double, flag boolean, nothing double, kind string"
)
ROLES = FeatureRoles(["amount", "flag", "nothing"], ["kind"])


def make_synthetic_cases(first_id: int, n_cases: int) -> list[tuple]:
    """Generate cases whose risk depends on a missing amount and on categories that aren't adjacent in sort order."""
    rng, rows = random.Random(first_id), []
    for case_id in range(first_id, first_id + n_cases):
        category = rng.choice(["a", "b", "c", "d", None])
        is_missing = rng.random() < 0.3
        risk = 0.05 + 0.45 * (category in ("b", "d")) + 0.45 * is_missing
        amount = rng.choice(
            [None, NAN] if is_missing else [-INF, INF, rng.gauss(0, 1), 0.0]
        )
        rows.append(
            (
                case_id,
                int(rng.random() < risk),
                amount,
                rng.choice([True, False, None]),
                None,
                category,
            )
        )
    return rows


@pytest.fixture(scope="module")
def train(spark):
    return local_frame(spark, make_synthetic_cases(0, 900), CASE_SCHEMA)


@pytest.fixture(scope="module")
def valid(spark):
    return local_frame(spark, make_synthetic_cases(1000, 400), CASE_SCHEMA)


def test_saved_roles_preserve_feature_order(spark, frame, tmp_path):
    df = frame(
        [("a", 7, True, 3, 1, NAN)],
        "t string, case_id long, b boolean, WEEK_NUM long, target int, x double",
    )
    FeatureRoles.of(df).save(spark, str(tmp_path))
    assert_rows(
        build_training_frame(df, FeatureRoles.load(spark, str(tmp_path))),
        [(7, 1, 3, [1.0, NAN], ["a"])],
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return df.rdd.map(lambda row: rows_read.add(1) or row).toDF(df.schema), rows_read


def test_closing_iterator_cancels_prefetched_jobs(spark):
    job_running, started, finished = Event(), [], []

    def run_jobs_for(seconds: int) -> int:
        started.append(seconds)
        deadline = time.monotonic() + seconds
        while time.monotonic() < deadline:
            spark.range(10).collect()
            job_running.set()
        finished.append(seconds)
        return seconds

    with closing(
        iter_with_prefetch(spark, run_jobs_for, [0, 60, 61], ahead=1)
    ) as results:
        assert next(results) == 0
        assert job_running.wait(60)
    assert (sorted(started), finished) == ([0, 60], [0])
    assert not spark.sparkContext.getJobTags() and spark.range(10).count() == 10
