"""Identity resolution against SQL that compares all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators.resolution import Identities, open_candidates, resolve
from tributary.plans import resolution_jobs


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_results_and_review_table_match_sql(spark, folder, request, tmp_path):
    path = request.getfixturevalue(folder)
    assert_same(resolution_jobs.resolve_all(spark, path, str(tmp_path)), resolution_jobs.IDENTITY_RESOLUTION_SQL, path)
    several = f"""SELECT system, id AS source_id, crm AS crm_customer_id FROM ({resolution_jobs.REMAINING_CANDIDATES_SQL})
                  QUALIFY count(*) OVER (PARTITION BY system, id) > 1"""
    assert_same(open_candidates(spark, str(tmp_path)), several, path)


def test_preferences_and_tax_ids_that_differ(spark, tmp_path):
    # People and contact data are made up for the test.
    columns = "id string, cpf string, email string, phone string"
    crm = [
        ("c1", "11", "a@x", None),
        ("c2", "11", "b@x", None),
        ("c3", None, "c@x", None),
        ("c4", "44", "c@x", None),
        ("c5", None, "d@x", None),
        ("c6", None, "d@x", None),
    ]
    erp = [("e1", "1-1", "B@X ", None), ("e2", "11", None, None), ("e3", "99", "c@x", None), ("e4", None, "c@x", None), ("e5", "99", "a@x", None), (" ", "11", None, None)]
    evidence = {"TAX_ID": "cpf", "EMAIL": "email", "PHONE": "phone"}
    customers = Identities("crm", spark.createDataFrame(crm, columns), "id", evidence)
    accounts = Identities("erp", spark.createDataFrame(erp, columns), "id", evidence)
    got = {r.source_id: (r.status, r.crm_customer_id, r.methods, r.match_score) for r in resolve(spark, customers, [accounts], str(tmp_path)).collect()}
    assert got == {
        "E1": ("MATCHED", "C2", ["EMAIL", "TAX_ID"], 1.0),
        "E2": ("AMBIGUOUS", None, [], None),
        "E3": ("MATCHED", "C3", ["EMAIL"], 1.0),
        "E4": ("AMBIGUOUS", None, [], None),
        "E5": ("UNMATCHED", None, [], None),
    }


def test_a_value_that_everyone_shares_makes_no_pairs(spark, tmp_path):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("id"), F.lit("info@shop.example").alias("email"))
    customers, accounts = (Identities(name, rows, "id", {"EMAIL": "email"}) for name in ("crm", "erp"))
    got = resolve(spark, customers, [accounts], str(tmp_path))
    assert [tuple(r) for r in got.groupBy("status").count().collect()] == [("AMBIGUOUS", 20_000)]
    assert spark.read.parquet(f"{tmp_path}/candidates").count() == 20_000
