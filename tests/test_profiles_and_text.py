"""Profiling reports and text jobs against reference SQL, plus golden text cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck_connection
from tributary.functions.text import repair_text
from tributary.plans import profile_jobs, profile_sql, text_jobs, text_sql

CASES = [
    (profile_jobs, "table_summary", profile_sql.TABLE_SUMMARY_SQL),
    (profile_jobs, "distinct_stats", profile_sql.DISTINCT_STATS_SQL),
    (profile_jobs, "key_profile_exact", profile_sql.KEY_PROFILE_EXACT_SQL),
    (profile_jobs, "repeated_drops", profile_sql.REPEATED_DROPS_SQL),
    (profile_jobs, "late_drops", profile_sql.LATE_DROPS_SQL),
    (profile_jobs, "schema_drift_report", profile_sql.SCHEMA_DRIFT_REPORT_SQL),
    (profile_jobs, "load_control", profile_sql.LOAD_CONTROL_SQL),
    (text_jobs, "full_name", text_sql.FULL_NAME_SQL),
    (text_jobs, "contact_variants", text_sql.CONTACT_VARIANTS_SQL),
    (text_jobs, "system_sample", text_sql.SYSTEM_SAMPLE_SQL),
    (text_jobs, "inject_defects", text_sql.INJECT_DEFECTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, medium, module, name, sql):
    assert_same(getattr(module, name)(spark, medium), sql, medium)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, module, name, sql):
    assert_same(getattr(module, name)(spark, odd), sql, odd)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_counts_stay_within_three_percent(spark, data_root, sf):
    base = f"{data_root}/{sf}"
    exact = {(r.table_name, r.column_name): r.distinct_values for r in profile_jobs.key_profile_exact(spark, base).collect()}
    for r in profile_jobs.key_profile_approx(spark, base).collect():
        want = exact[(r.table_name, r.column_name)]
        assert abs(r.distinct_estimate - want) <= 0.03 * want, (r.table_name, r.column_name)
    con = duck_connection(base)
    for r in profile_jobs.distinct_stats_approx(spark, base).collect():
        want = con.sql(f"SELECT count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchall()[0][0]
        assert abs(r.distinct_estimate - want) <= 0.03 * want


def test_repair_changes_only_misdecoded_text(spark):
    # made-up values: mis-decoded, valid upper-case accents, valid accents, text outside Latin-1, NULL
    df = spark.createDataFrame([("SÃ£o",), ("SÃO PAULO",), ("Câmara",), ("Ã£ €",), (None,), ("JoÃ£o",)], "v string")
    assert [r[0] for r in df.select(repair_text("v")).collect()] == ["São", "SÃO PAULO", "Câmara", "Ã£ €", None, "João"]


def test_publishing_a_day_twice_keeps_one_copy(spark, medium):
    first = text_jobs.landing_publish(spark, medium)
    rows = first.count()
    assert rows > 0
    assert "landing_file" not in first.columns
    con = duck_connection(medium)
    want = con.sql("SELECT count(*) FROM crm_customers WHERE landing_file LIKE '%/2026/03/07/%'").fetchall()[0][0]
    assert rows == want
    assert first.filter(F.col("city").rlike("Ã£")).count() == 0
