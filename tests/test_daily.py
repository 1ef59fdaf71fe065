"""The daily run: its figures, the drops it publishes and the states it leaves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tributary.operators import changes
from tributary.plans import change_jobs, daily_jobs, daily_sql
from tributary.plans.daily_jobs import DAY, FIRST_DAY, LAST_DAY, SYSTEMS, dataset_folder, run_days, state_before
from tributary.sources.landing import read_table
from tributary.sources.storage import run_folder

NEXT = LAST_DAY + dt.timedelta(days=1)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_figures_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(daily_jobs.daily_change_apply(spark, folder), daily_sql.DAILY_CHANGE_APPLY_SQL, folder)
    assert_same(daily_jobs.daily_load_summary(spark, folder), daily_sql.DAILY_LOAD_SUMMARY_SQL, folder)
    orders = daily_jobs.daily_orders_publish(spark, folder)
    assert_same(orders, daily_sql.DAILY_ORDERS_PUBLISH_SQL, folder, [c for c in orders.columns if c != "payment_id"])
    assert orders.select("payment_id").distinct().count() == orders.count()


def test_final_states_match_the_rules_applied_at_once(spark, small):
    """Applying the whole feed in one step gives the same states, but for the few events of other days."""
    root = run_days(spark, small, dt.date(2000, 1, 1), dt.date(2100, 1, 1), run_folder(spark, "daily-test")).root
    events = changes.clean_events(read_table(spark, small, "change_events"))
    crm, erp, web = (state_before(spark, root, s, dt.date(2100, 1, 2)) for s in SYSTEMS[:3])
    for state, expected in (
        (crm, change_jobs.apply_contact_changes(spark, small).drop("applied_events")),
        (web, change_jobs.apply_logins(spark, small).drop("logins")),
        (erp, change_jobs.recompute_changed(spark, small)),
    ):
        key = expected.columns[0]
        found = state.join(expected.select(key), key, "left_semi").select(*[F.col(c).cast(expected.schema[c].dataType) for c in expected.columns])
        assert spark_rows(found) == spark_rows(expected)
    arrived = events.filter("event_type = 'signup'").count()
    assert arrived and crm.filter("status = 'ACTIVE' and street is null").count() >= arrived


def test_days_can_run_one_after_another_and_again(spark, small):
    once, steps, base = (run_folder(spark, f"daily-{name}") for name in ("once", "steps", "base"))
    middle = dt.date(2026, 3, 9)
    run_days(spark, small, FIRST_DAY, LAST_DAY, once)
    run_days(spark, small, FIRST_DAY, middle, steps)
    daily_jobs.compact_state(spark, steps, middle, base)
    for root in (steps, base):
        run_days(spark, small, middle + dt.timedelta(days=1), LAST_DAY, root)
        for system in SYSTEMS:
            want = state_before(spark, once, system, NEXT)
            assert spark_rows(state_before(spark, root, system, NEXT), want.columns) == spark_rows(want), system.name
    folders = [(s.name, s.entity) for s in SYSTEMS] + [("erp", "orders"), ("erp", "payments")]
    read = lambda root, folder: spark_rows(spark.read.parquet(dataset_folder(root, *folder)))
    before = {folder: read(steps, folder) for folder in folders}
    assert before == {folder: read(once, folder) for folder in folders}
    run_days(spark, small, middle, middle, steps)
    assert before == {folder: read(steps, folder) for folder in folders}
    assert DAY not in spark.read.parquet(f"{dataset_folder(once, 'erp', 'orders')}/{DAY}={middle}").columns
