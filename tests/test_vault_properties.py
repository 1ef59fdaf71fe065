"""Golden hashes, edge cases and properties of the vault loaders."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tributary.functions.keys import hash_key
from tributary.operators.vault import (
    MatchRule, collapse_versions, load, match_evidence, stage_dependent_link, stage_hub, stage_link, stage_same_as, stage_satellite,
)
from tributary.plans import vault_jobs
from tributary.sources.storage import run_folder

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 7, 27, 20, 0, tzinfo=UTC)


def bronze(spark, rows, schema):
    """Made-up Bronze rows: source columns plus load time, system and source date."""
    return spark.createDataFrame(rows, schema + ", _ingested_at timestamp, _source_system string, _source_date date")


def test_golden_hashes(spark):
    df = spark.createDataFrame([(1,)], "x int")
    got = df.select(
        hash_key(F.lit("CRM"), F.lit("CRM-100")),
        hash_key(F.lit("ERP"), F.lit("ERP-900")),
        hash_key(F.lit("ECOMMERCE"), F.lit("ECOM-300")),
        hash_key(F.lit("ERP"), F.lit("ORDER-500")),
        hash_key(hash_key(F.lit("ERP"), F.lit("ERP-900")), hash_key(F.lit("ERP"), F.lit("ORDER-500"))),
        hash_key(hash_key(F.lit("ERP"), F.lit("ORDER-500")), F.lit("1")),
        hash_key(F.lit(None).cast("string")),
    ).first()
    assert list(got) == [
        "800daf1d516565f0768e00b03faa63185a9860916d2848e929a079bf2f56ad29",
        "439db35f9d01ce9f65ec4289d319c182819720d5779055e9a40b304b683e70cd",
        "931612b97639f33bad4cba66ee5171655a169ee276ad48f9654893ee79ff444c",
        "616b25e6b544138938587003a20019079f93b173c028980417a48c98c72b2340",
        "d731bba02629a999b4b238d630b844219cf84dc38185f3fffb73a1469977ba02",
        "301d1bdb7849a94d77e089c2cb45a98defb9a92257c78da5a7a256a029ad7fb9",
        "dd9c8445e43d2717ad906b284ae560a4e9e16eb87f64ce27d0fdf3446e64ef44",
    ]


def test_hub_keys_ignore_case_spaces_and_blanks(spark):
    df = bronze(spark, [(" a ", T0, "crm", None), ("A", T0, "crm", None), ("", T0, "crm", None), (None, T0, "crm", None)], "id string")
    staged = stage_hub("hub", "customer", [(df, "id", "CRM"), (df, "id", "ERP")])
    rows = staged.frame.collect()
    assert sorted((r.business_key_context, r.customer_bk) for r in rows) == [("CRM", "A"), ("ERP", "A")]


def test_hub_fails_when_no_source_has_its_column(spark):
    df = bronze(spark, [("x", T0, "crm", None)], "other string")
    with pytest.raises(ValueError):
        stage_hub("hub", "customer", [(df, "id", "CRM")])


def test_satellite_collapses_only_consecutive_repeats(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6)]
    rows = [
        ("C1", "A", T0 + dt.timedelta(days=0), "crm", days[0]),
        ("C1", "B", T0 + dt.timedelta(days=1), "crm", days[1]),
        ("C1", "B", T0 + dt.timedelta(days=2), "crm", days[2]),
        ("C1", "A", T0 + dt.timedelta(days=3), "crm", days[3]),
        ("C1", " a ", T0 + dt.timedelta(days=4), "crm", days[4]),
    ]
    df = bronze(spark, rows, "id string, city string")
    staged = stage_satellite("sat", df, "customer_hk", hash_key(F.lit("CRM"), "id"), [F.col("id")], ["id"], "crm")
    assert [r.city for r in staged.frame.orderBy("load_datetime").collect()] == ["A", "B", "A"]


def test_two_source_dates_with_one_load_time_keep_both_versions(spark):
    rows = [("C1", "A", T0, "crm", dt.date(2026, 3, 2)), ("C1", "B", T0, "crm", dt.date(2026, 3, 3))]
    df = bronze(spark, rows, "id string, city string")
    staged = stage_satellite("sat", df, "customer_hk", hash_key(F.lit("CRM"), "id"), [F.col("id")], ["id"], "crm")
    assert staged.frame.count() == 2


def test_links_reject_blank_parts(spark):
    rows = [("O1", "E1", None, T0, "erp", None), ("O2", " ", "W2", T0, "erp", None), (None, "E3", None, T0, "erp", None)]
    df = bronze(spark, rows, "order_id string, erp_customer_id string, customer_id string")
    staged = stage_link("link", df, "order_id", "ERP", [("erp_customer_id", "ERP"), ("customer_id", "ECOMMERCE")])
    assert staged.frame.count() == 2
    payments = bronze(spark, [("O1", 1, T0, "erp", None), ("O1", None, T0, "erp", None)], "order_id string, payment_sequential int")
    assert stage_dependent_link("dep", payments, "order_id", "ERP", "payment_sequential").frame.count() == 1


def test_same_as_needs_two_contexts_and_a_value(spark):
    rows = [("C1", "x@e", T0, "crm", None), ("C2", "x@e", T0, "crm", None), ("C3", "", T0, "crm", None)]
    crm = bronze(spark, rows, "id string, email string")
    web = bronze(spark, [("W1", " X@E ", T0, "ecommerce", None), ("W2", "", T0, "ecommerce", None)], "wid string, mail string")
    staged = stage_same_as(
        "same_as", [(crm, MatchRule("id", "CRM", "email", "EXACT_EMAIL")), (web, MatchRule("wid", "ECOMMERCE", "mail", "EXACT_EMAIL"))]
    )
    rows = staged.frame.collect()
    assert len(rows) == 2
    assert all(r.match_value == "X@E" and r.customer_hk_left < r.customer_hk_right for r in rows)


def test_rerun_inserts_nothing(spark, small):
    target = run_folder(spark, "rerun")
    first = vault_jobs.load_vault(spark, small, target)
    assert sum(r.rows_inserted for r in first) > 0
    before = {r.name: spark.read.parquet(f"{target}/{r.name}").count() for r in first}
    second = vault_jobs.load_vault(spark, small, target)
    assert all(r.rows_inserted == 0 for r in second)
    assert {r.name: spark.read.parquet(f"{target}/{r.name}").count() for r in second} == before


def test_repartitioned_input_changes_nothing(spark, small):
    from tributary.plans.vault_config import OBJECTS, stage_object
    from tributary.sources.landing import read_bronze

    plain = vault_jobs.bronze_reader(spark, small)

    def shuffled(name):
        return read_bronze(spark, small, name).repartition(7, F.rand(3))

    for name in ("hub_customer", "sat_customer_crm", "same_as_link_customer", "link_customer_order"):
        a = stage_object(OBJECTS[name], plain).frame
        b = stage_object(OBJECTS[name], shuffled).frame
        assert spark_rows(a) == spark_rows(b), name


def test_load_reports_rejected_rows(spark):
    df = bronze(spark, [("A", T0, "crm", None), ("", T0, "crm", None), (None, T0, "crm", None)], "id string")
    result = load(spark, stage_hub("hub", "customer", [(df, "id", "CRM")]), f"{run_folder(spark, 'rejects')}/hub")
    assert (result.rows_inserted, result.rows_rejected) == (1, 2)


def test_catalog_tables_round_trip(spark, small, tmp_path):
    from tributary.sources.landing import ensure_schema, read_catalog_table, read_table

    ensure_schema(spark, "bronze_test.crm_customers", str(tmp_path / "bronze_test"))
    read_table(spark, small, "crm_customers").write.mode("overwrite").saveAsTable("bronze_test.crm_customers")
    assert read_catalog_table(spark, "bronze_test.crm_customers").count() == read_table(spark, small, "crm_customers").count()


def test_salted_hot_values_give_the_same_pairs(spark):
    # made-up evidence: one e-mail shared by many identities in two systems
    crm = bronze(spark, [(f"C{i}", "shared@e", T0, "crm", None) for i in range(40)], "id string, email string")
    web = bronze(spark, [(f"W{i}", "shared@e", T0, "ecommerce", None) for i in range(30)], "wid string, mail string")
    rules = [(crm, MatchRule("id", "CRM", "email", "EXACT_EMAIL")), (web, MatchRule("wid", "ECOMMERCE", "mail", "EXACT_EMAIL"))]
    plain = stage_same_as("same_as", rules).frame
    salted = stage_same_as("same_as", rules, hot_value_rows=5).frame
    assert plain.count() == 40 * 30
    assert spark_rows(plain) == spark_rows(salted)


def test_evidence_is_shuffled_by_short_ids(spark):
    # made-up evidence of two rows for one identity
    crm = bronze(spark, [("c1", "a@e", T0, "crm", None), (" C1", "A@E ", T0, "crm", None)], "id string, email string")
    found, _ = match_evidence("same_as", [(crm, MatchRule("id", "CRM", "email", "EXACT_EMAIL"))])
    shuffled = found._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert "_id" in shuffled and "sha2(" not in shuffled
    assert [(r.value, r.hk) for r in found.collect()] == [("A@E", found.select(hash_key(F.lit("CRM"), F.lit("C1"))).first()[0])]


def test_parents_with_very_many_rows_have_the_same_versions(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise("hot").alias("hk"),
        (F.lit(T0) + F.make_dt_interval((F.col("id") % 7).cast("int"))).alias("load_datetime"),
        F.lit(dt.date(2026, 7, 27)).alias("_source_date"),
        (F.col("id") % 7 / 2).cast("int").cast("string").alias("hashdiff"),
    )
    few, many = collapse_versions(rows, "hk"), collapse_versions(rows, "hk", hot_parent_rows=100)
    assert few.count() == 1000 + 4 and spark_rows(few) == spark_rows(many)


def test_loading_in_landing_order_equals_loading_at_once(spark, small):
    from tributary.plans.vault_config import OBJECTS, stage_object
    from tributary.sources.landing import read_bronze

    names = ["hub_customer", "link_customer_order", "sat_customer_crm", "sat_order_erp", "same_as_link_customer"]
    times = sorted(
        r[0] for r in read_bronze(spark, small, "crm_customers").select(F.unix_micros("_ingested_at")).distinct().collect()
    )
    cutoffs = times[::4] + [times[-1]]
    stepwise = run_folder(spark, "stepwise-load")
    for cutoff in cutoffs:
        def upto(name, cutoff=cutoff):
            return read_bronze(spark, small, name).filter(F.unix_micros("_ingested_at") <= F.lit(cutoff))

        for n in names:
            load(spark, stage_object(OBJECTS[n], upto), f"{stepwise}/{n}")
    at_once = run_folder(spark, "at-once-load")

    def upto_last(name):
        return read_bronze(spark, small, name).filter(F.unix_micros("_ingested_at") <= F.lit(times[-1]))

    for n in names:
        load(spark, stage_object(OBJECTS[n], upto_last), f"{at_once}/{n}")
        a = spark.read.parquet(f"{stepwise}/{n}")
        b = spark.read.parquet(f"{at_once}/{n}")
        columns = [c for c in b.columns if not (n.startswith("hub_") and c == "record_source")]
        assert spark_rows(a, columns) == spark_rows(b, columns), n


def shuffled_columns(df):
    """Names of the columns that a plan's exchanges move."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved
    return [{column.strip().partition("#")[0] for column in columns.split(", ")} for columns in moved]


@pytest.mark.parametrize("name", ["same_as_link_customer", "link_customer_order", "link_order_payment_occurrence"])
def test_hashes_are_worked_out_after_shuffling(spark, small, name):
    from tributary.plans.vault_config import OBJECTS, stage_object

    moved = shuffled_columns(stage_object(OBJECTS[name], vault_jobs.bronze_reader(spark, small)).frame)
    assert not {c for c in set().union(*moved) if c.endswith("hk") or "_hk_" in c}


def test_satellite_of_some_columns_has_the_versions_of_all(spark, small):
    from tributary.plans.vault_config import OBJECTS, stage_object

    bronze = vault_jobs.bronze_reader(spark, small)
    whole = stage_object(OBJECTS["sat_customer_crm"], bronze).frame
    some = stage_object(OBJECTS["sat_customer_crm"], bronze, ("email", "city")).frame
    assert spark_rows(some) == spark_rows(whole.select(*some.columns))
    assert "street" not in set().union(*shuffled_columns(some)) and {"email", "city"} < set(some.columns)
    assert any("street" in moved and not {"customer_hk", "hashdiff"} & moved for moved in shuffled_columns(whole))


def test_phone_evidence_is_compared_with_phone_pairs_only(spark, small):
    from tributary.plans.vault_config import PHONE_SAME_AS, stage_object

    target, bronze = run_folder(spark, "phones"), vault_jobs.bronze_reader(spark, small)
    vault_jobs.load_objects(spark, bronze, target, ["same_as_link_customer"])
    path = f"{target}/same_as_link_customer"
    staged = [stage_object(PHONE_SAME_AS, bronze) for _ in range(2)]
    assert spark.read.parquet(path).filter(staged[0].alike).isEmpty()
    first, second = [load(spark, s, path).rows_inserted for s in staged]
    assert first > 0 and second == 0
