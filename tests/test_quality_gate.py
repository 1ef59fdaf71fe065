"""The quality gate: its report against SQL, what it keeps apart, and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from tributary.operators.quality_gate import gated_rows, run_gate
from tributary.plans import quality_jobs
from tributary.plans.quality_jobs import DICTIONARY
from tributary.sources.landing import read_table


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_report_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same(quality_jobs.landing_quality_gate(spark, path), quality_jobs.LANDING_QUALITY_SQL, path)


def test_every_row_is_kept_once_and_later_files_join(spark, odd, tmp_path):
    names = ("erp_customers", "erp_orders")
    dictionary = {name: DICTIONARY[name] for name in names}
    tables = {name: read_table(spark, odd, name) for name in names}
    last = tables["erp_orders"].agg(F.max("landing_file")).first()[0]
    early = tables | {"erp_orders": tables["erp_orders"].filter(F.col("landing_file") < last)}
    run_gate(spark, early, dictionary, str(tmp_path))
    report = spark_rows(run_gate(spark, tables, dictionary, str(tmp_path)))
    assert spark_rows(run_gate(spark, tables, dictionary, str(tmp_path))) == report
    for name, rows in tables.items():
        good = gated_rows(spark, str(tmp_path), name, accepted=True)
        bad = gated_rows(spark, str(tmp_path), name, accepted=False)
        copied = bad.select(*rows.columns, F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
        assert spark_rows(good.select(*rows.columns).unionByName(copied)) == spark_rows(rows)
        assert bad.filter(F.size("broken_rules") == 0).isEmpty()
        failed = sum(n for (table, _, rule, n, _), times in report.items() if table == name and rule == "ANY")
        assert bad.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0] == failed


def test_rows_of_a_lost_run_stay_unseen(spark, tmp_path):
    columns = "seller_id string, seller_rating decimal(3,2), landing_file string"
    rows = spark.createDataFrame([("s1", None, "a"), ("s2", None, "a")], columns).withColumn("seller_rating", F.lit("1.0").cast("decimal(3,2)"))
    rows.withColumns({"broken_rules": F.array(F.lit("RANGE")), "copies": F.lit(1).cast("long"), "accepted": F.lit(False)}).write.partitionBy(
        "accepted"
    ).parquet(f"{tmp_path}/ecommerce_sellers/run_id=lost")
    run_gate(spark, {"ecommerce_sellers": rows}, {"ecommerce_sellers": DICTIONARY["ecommerce_sellers"]}, str(tmp_path))
    assert gated_rows(spark, str(tmp_path), "ecommerce_sellers", accepted=False).count() == 2
    assert gated_rows(spark, str(tmp_path), "ecommerce_sellers", accepted=True).count() == 0
