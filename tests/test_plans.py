"""Test that query plans include the optimizations needed for large tables."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.defaults import RUN_DATE
from daybook.functions.periods import yesterday
from daybook.operators.joins import KeyFrequencies
from daybook.plans.analytics.funnel import install_counts
from daybook.plans.analytics.members import member_register
from daybook.plans.analytics.sessions import app_sessions, sessionize_events
from daybook.plans.analytics.versions import device_upgrades, first_version_cohorts
from daybook.plans.definitions.locker import locker_events
from daybook.session import settings_of
from daybook.sinks.tables import Table
from daybook.sources.warehouse import Warehouse
from tests.rows import event
from tests.support import (
    get_physical_plan,
    planned_for_large_tables,
    collect_sorted_rows,
)


@pytest.fixture
def data_dir(spark, sample_data):
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield str(sample_data / "sf0.001")


def test_date_filter_is_pushed_down_and_columns_are_pruned(spark, data_dir):
    warehouse = Warehouse(spark, data_dir)
    tables = map(warehouse.read, ("app_installs", "customer_master"))
    plan = get_physical_plan(install_counts(*tables, yesterday(RUN_DATE)))
    assert "GreaterThanOrEqual(install_date,2024-12-15)" in plan
    assert (
        "ReadSchema: struct<device_id:string,install_date:date,platform:string>" in plan
    )
    assert "ReadSchema: struct<device_id:string,internal_test_tagging:string>" in plan


def test_locker_event_name_filter_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(locker_events(Warehouse(spark, data_dir)))
    assert re.search(r"PushedFilters: \[[^\]]*In\(event_name", plan)


def test_member_register_probes_each_join_key_once(
    spark, data_dir, no_broadcast, monkeypatch
):
    original_probe = KeyFrequencies._probe
    probed_keys = []

    def probe_spy(frequencies, key):
        if key not in frequencies._probed:
            probed_keys.append((*frequencies._rows.inputFiles(), key))
        return original_probe(frequencies, key)

    monkeypatch.setattr(KeyFrequencies, "_probe", probe_spy)
    member_register(Warehouse(spark, data_dir))
    assert len(probed_keys) == len(set(probed_keys)) > 2


@pytest.mark.parametrize("job", [device_upgrades, first_version_cohorts])
def test_versions_are_parsed_after_event_aggregation(spark, data_dir, job):
    plan = job(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    _, child_plan = re.split(r"Aggregate \[device_id#\d+, app_version#\d+\].*\n", plan)
    assert "RLIKE" in plan and "RLIKE" not in child_plan


def test_sessionization_shuffles_events_and_time_buckets_once_each(
    spark, data_dir, monkeypatch
):
    original_replace, plans = Table.replace, []

    def replace_spy(table, df):
        plans.append(get_physical_plan(df))
        original_replace(table, df)

    monkeypatch.setattr(Table, "replace", replace_spy)
    app_sessions(spark, data_dir)
    assert [(plan.count("Exchange"), plan.count("FileScan")) for plan in plans] == [
        (2, 1)
    ]


def test_skewed_time_bucket_is_partitioned_by_all_columns(spark, tables):
    hot_key_events = [event("d1", flow=str(n)) for n in range(20)]
    tables.add("app_events", *hot_key_events, *hot_key_events, event("d2"), event("d2"))
    with planned_for_large_tables(spark):
        sessions = sessionize_events(
            Warehouse(spark, tables.path).read("app_events"), F.lit(False), 30
        )
    assert re.search(
        r"Exchange hashpartitioning\([^)]*flow", get_physical_plan(sessions)
    )
    assert collect_sorted_rows(sessions, "device_id", "events") == [
        ("d1", 20),
        ("d2", 1),
    ]
