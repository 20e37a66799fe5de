"""Test each catalog query on sample, edge-case and empty tables, using any reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.operators.lookups import BROADCAST_CONFIG_KEY
from ledgerloom.plans import catalog, sql
from tests.support import assert_same_rows, run_reference_sql, write_tables

QUERIES = catalog()

# Plan the edge-case tables as if they were large: disable broadcasts and partition coalescing.
# The unusual session time zone must not affect the results either.
LARGE_SCALE_SETTINGS = {
    BROADCAST_CONFIG_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, samples, awkward_dir, tmp_path_factory):
    """Yield a future per selected case, run concurrently because small queries leave cores idle."""
    large_scale_session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(name, value)
    inputs = {
        "sample": (spark, str(samples / "sf0.01")),
        "awkward": (large_scale_session, awkward_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def run_query(tables, name):
        session, data_dir = inputs[tables]
        expected = (
            run_reference_sql(name, data_dir) if sql.has_statement(name) else None
        )
        return QUERIES[name](session, data_dir).toArrow(), expected

    tests = request.session.items
    selected = [
        test.callspec.params for test in tests if "outcomes" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(outcomes, tables, name):
    actual, expected = outcomes[tables, name].result()
    if expected is None:
        assert (actual.num_rows == 0) == (tables == "empty")
    else:
        assert_same_rows(actual, expected)
        assert (
            expected.num_rows or tables == "empty"
        ), "these tables do not exercise the query"


def test_aggregates_can_be_joined_back_without_adaptive_execution(
    spark, settings, awkward_dir
):
    settings("spark.sql.adaptive.enabled", "false")
    groups_df = QUERIES["transfer_groups"](spark, awkward_dir)
    assert_same_rows(
        groups_df.toArrow(), run_reference_sql("transfer_groups", awkward_dir)
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
