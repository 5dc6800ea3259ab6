"""Tests that each query matches its reference SQL, where available, on edge-case, sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from celltide.errors import NoInputError
from celltide.queries.catalogue import QUERIES, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES_REQUIRING_INPUT = [
    "raw_zone_rebuild",
    "anomaly_scoring_full",
    "landing_typed_scan",
]
CASES = [
    (tables, name)
    for tables in ("awkward", "sample", "empty")
    for name in QUERIES
    if get_reference_sql(name)
    and not (tables == "empty" and name in QUERIES_REQUIRING_INPUT)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since single-threaded planning dominates queries this small."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}

    def compare(tables, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            get_reference_sql(name),
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", QUERIES_REQUIRING_INPUT)
def test_query_raises_when_required_input_is_empty(spark, empty_dir, name):
    with pytest.raises(NoInputError):
        QUERIES[name](spark, empty_dir)
