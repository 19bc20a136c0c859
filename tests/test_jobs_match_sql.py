"""Test that every job with an equivalent SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from daybook.jobs import all_jobs, equivalent_sql
from daybook.operators.time_range import PARTITION_SUFFIX
from daybook.sources.warehouse import Warehouse
from tests import messy
from tests.support import Tables, assert_matches_sql, planned_for_large_tables

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}

PARTITION_TIMES = {
    "app_events": "received_at",
    "app_installs": "install_time",
    "app_uninstalls": "event_time",
    "customer_data": "last_updated_at",
    "document_uploads": "created_at",
    "landed_files": "file_updated",
    "payment_transactions": "created_at",
}


def compare_jobs_to_sql(request, spark, data_dir, sql_dir=None):
    """Compare the selected jobs to their SQL concurrently, since query planning dominates runtime."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], sql_dir or data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_data):
    return compare_jobs_to_sql(request, spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return compare_jobs_to_sql(
        request, spark, Tables(tmp_path_factory.mktemp("empty")).path
    )


@pytest.fixture(scope="module")
def on_messy(request, spark, tmp_path_factory):
    tables = Tables(tmp_path_factory.mktemp("messy"))
    messy.populate_tables(tables, seed=1)
    with planned_for_large_tables(spark):
        return compare_jobs_to_sql(request, spark, tables.path)


@pytest.fixture(scope="module")
def on_partitioned(request, spark, tmp_path_factory):
    tables = Tables(tmp_path_factory.mktemp("flat"))
    partitioned_dir = tmp_path_factory.mktemp("by_day")
    messy.populate_tables(tables, seed=4)
    unpartitioned = Warehouse(spark, tables.path)
    for name in unpartitioned.table_names():
        time_col = PARTITION_TIMES.get(name)
        partition_cols = (
            {time_col + PARTITION_SUFFIX: F.to_date(time_col)} if time_col else {}
        )
        writer = (
            unpartitioned.read(name)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.parquet(f"{partitioned_dir}/{name}.parquet")
    return compare_jobs_to_sql(
        request, spark, str(partitioned_dir), sql_dir=tables.path
    )


@pytest.mark.parametrize("name", JOBS)
def test_sample_warehouse(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_empty_warehouse(on_empty, name):
    on_empty[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_messy_warehouse(on_messy, name):
    on_messy[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_warehouse_partitioned_by_day(on_partitioned, name):
    on_partitioned[name].result()
