"""Test sketch estimates against exact results, and model predictions against held-out labels."""

import random
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybook.plans.estimates.predictions import early_uninstall_model, no_show_model
from daybook.plans.estimates.sketches import (
    approx_active_devices,
    approx_heavy_hitter_devices,
    approx_wealth_quantiles,
    find_heavy_hitter_devices,
)
from tests import messy
from tests.rows import customer, event, install, uninstall
from tests.support import Tables, query, collect_sorted_rows


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, spark, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    tables = Tables(tmp_path_factory.mktemp(request.param))
    if request.param == "messy":
        messy.populate_tables(tables, seed=3)
    return tables.path


def test_active_device_estimates_are_within_five_percent(spark, data_dir):
    statement = "SELECT event_time::DATE, list(DISTINCT device_id) FROM app_events"
    devices = dict(
        query(data_dir, f"{statement} WHERE device_id IS NOT NULL GROUP BY ALL")
    )
    estimates = collect_sorted_rows(approx_active_devices(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(devices)
    for day, *counts in estimates:
        for start, estimate in zip(
            (day, day - timedelta(2), day.replace(day=1)), counts
        ):
            exact = len(
                set().union(*(ids for dt, ids in devices.items() if start <= dt <= day))
            )
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_incremental_run_reuses_stored_sketches(spark, tables, tmp_path, output):
    tables.add(
        "app_events", *(event(device, at="2024-11-30 10:00:00") for device in ("", "a"))
    )
    approx_active_devices(spark, tables.path, output_dir=output)
    recent_tables = Tables(tmp_path / "recent")
    recent_tables.add(
        "app_events", *(event(device, at="2024-12-02 10:00:00") for device in "ab")
    )
    estimates = approx_active_devices(
        spark, recent_tables.path, since=date(2024, 12, 1), output_dir=output
    )
    assert [row[1:] for row in collect_sorted_rows(estimates)] == [(2, 2, 2), (2, 3, 2)]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = {
        (source, metric): sorted(values)
        for metric in ("assets_advised", "income_lac", "age")
        for source, values in query(
            data_dir,
            f"""SELECT media_source, list({metric}) FROM customer_master
            WHERE system_status = 'Live' AND internal_test_tagging IS NULL
              AND isfinite({metric}::DOUBLE) GROUP BY ALL""",
        )
    }
    rows = approx_wealth_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for source, metric, n, *estimates in rows:
        values = groups[source, metric]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * n - 1


def assert_finds_heavy_hitters(heavy_hitters, exact):
    totals = {}
    for (month, _), count in exact.items():
        totals[month] = totals.get(month, 0) + count
    reported = {(month, device) for month, device, _, _ in heavy_hitters}
    assert len(reported) == len(heavy_hitters)
    assert reported >= {
        key for key, count in exact.items() if count >= 0.01 * totals[key[0]]
    }
    for month, device, estimate, total in heavy_hitters:
        assert total == totals[month] and exact[month, device] >= 0.005 * total
        assert abs(estimate - exact[month, device]) <= 0.005 * total


def test_finds_heavy_hitter_devices(spark, data_dir):
    counts = query(
        data_dir,
        """SELECT date_trunc('month', event_time)::DATE, device_id, count(*) FROM app_events
        WHERE device_id IS NOT NULL GROUP BY ALL""",
    )
    exact = {(month, device): count for month, device, count in counts}
    assert_finds_heavy_hitters(
        approx_heavy_hitter_devices(spark, data_dir).collect(), exact
    )


@pytest.mark.parametrize(
    ("partitions", "noisy_rows"), [(1, "id < 90000"), (80, "id % 10 < 3")]
)
def test_finds_heavy_hitters_in_long_tailed_data(spark, partitions, noisy_rows):
    device = F.expr(f"if({noisy_rows}, 'noisy' || (id div 10 % 30), 'quiet' || id)")
    events = spark.range(0, 300_000, numPartitions=partitions).select(
        device.alias("device_id"),
        F.expr("TIMESTAMP_NTZ '2024-12-01'").alias("event_time"),
    )
    counts = events.groupBy("device_id").count().toArrow().to_pydict().values()
    exact = {(date(2024, 12, 1), device): count for device, count in zip(*counts)}
    heavy_hitters = find_heavy_hitter_devices(events).collect()
    assert len(heavy_hitters) == 30
    assert_finds_heavy_hitters(heavy_hitters, exact)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(
    ("model", "outcome", "is_known", "scale", "least_area"),
    [
        (no_show_model, "no_show", "no_show IS NOT NULL", "sf0.01", 0.55),
        (no_show_model, "no_show", "no_show IS NOT NULL", "sf0.1", 0.66),
        (
            early_uninstall_model,
            "uninstalled",
            "installed_at < '2024-12-13'",
            "sf0.01",
            0.56,
        ),
        (
            early_uninstall_model,
            "uninstalled",
            "installed_at < '2024-12-13'",
            "sf0.1",
            0.62,
        ),
    ],
)
def test_held_out_accuracy(
    spark, sample_data, model, outcome, is_known, scale, least_area
):
    predictions = model(spark, str(sample_data / scale)).where(is_known).toPandas()
    assert (
        area_under_curve(predictions[outcome], predictions["probability"]) >= least_area
    )
    assert abs(predictions["probability"].mean() - predictions[outcome].mean()) <= 0.06


@pytest.mark.parametrize(
    ("model", "cases"),
    [
        (
            no_show_model,
            """SELECT customer_id, discovery_appointment_date AS day, max(CASE
                WHEN discovery_meeting_status IN ('Not Attended', 'Not attended', 'No Show') THEN 1
                WHEN discovery_meeting_status = 'Completed' THEN 0 END)
            FROM customer_master WHERE internal_test_tagging IS NULL AND customer_id IS NOT NULL
              AND day >= '2024-12-08' GROUP BY ALL""",
        ),
        (
            early_uninstall_model,
            """SELECT device_id, since, EXISTS (
                SELECT 1 FROM app_uninstalls u WHERE u.device_id = i.device_id
                  AND event_time BETWEEN since AND since + INTERVAL 72 HOUR)::INT
            FROM (SELECT device_id, min(install_time) AS since FROM app_installs GROUP BY ALL) i
            WHERE device_id IS NOT NULL AND since >= '2024-12-01'""",
        ),
    ],
    ids=["no_show", "early_uninstall"],
)
def test_returns_label_and_probability_for_every_case(spark, data_dir, model, cases):
    rows = collect_sorted_rows(model(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(query(data_dir, cases))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_held_out_appointment_labels_do_not_leak(spark, tmp_path):
    outcomes = ["No Show", "Completed"]

    def predict(status):
        rng = random.Random(0)
        tables = Tables(tmp_path / status)
        rows = [
            customer(
                f"c{n}",
                age=rng.randint(20, 60),
                discovery_appointment_date="2024-12-07" if n < 60 else "2024-12-08",
                discovery_meeting_status=rng.choice(outcomes) if n < 60 else status,
            )
            for n in range(80)
        ]
        tables.add("customer_master", *rows)
        return [
            row[-1] for row in collect_sorted_rows(no_show_model(spark, tables.path))
        ]

    assert predict("No Show") == pytest.approx(predict("Completed"), abs=1e-9)


def test_future_events_and_uninstalls_do_not_leak(spark, tables):
    past = "2024-11-01 10:00:00"
    now = "2024-12-02 10:00:00"
    tables.add(
        "app_installs",
        install("new", now),
        *(install(f"d{n}", past) for n in range(40)),
    )
    tables.add("app_events", *(event(f"d{n}", at=past) for n in range(20)))
    tables.add("app_uninstalls", *(uninstall(f"d{n}", past) for n in range(18, 35)))
    [before] = early_uninstall_model(spark, tables.path).collect()

    tables.add("app_events", event("new", at="2024-12-02 11:00:01"))
    tables.add("app_uninstalls", uninstall("new", now))
    [after] = early_uninstall_model(spark, tables.path).collect()
    assert (before.uninstalled, after.uninstalled) == (0, 1)
    assert after.probability == pytest.approx(before.probability, abs=1e-9)
    assert before.probability > 0.5
