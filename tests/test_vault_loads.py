"""Vault loads against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tributary.plans import vault_jobs, vault_sql

CASES = [
    ("hub_customer_load", vault_sql.HUB_CUSTOMER_SQL),
    ("hub_order_load", vault_sql.HUB_ORDER_SQL),
    ("hub_product_load", vault_sql.HUB_PRODUCT_SQL),
    ("hub_seller_load", vault_sql.HUB_SELLER_SQL),
    ("link_customer_order_load", vault_sql.LINK_CUSTOMER_ORDER_SQL),
    ("link_order_payment_load", vault_sql.LINK_ORDER_PAYMENT_SQL),
    ("sat_customer_crm_load", vault_sql.SAT_CUSTOMER_CRM_SQL),
    ("sat_customer_erp_load", vault_sql.SAT_CUSTOMER_ERP_SQL),
    ("sat_customer_ecommerce_load", vault_sql.SAT_CUSTOMER_ECOMMERCE_SQL),
    ("sat_customer_loyalty_load", vault_sql.SAT_CUSTOMER_LOYALTY_SQL),
    ("sat_order_erp_load", vault_sql.SAT_ORDER_ERP_SQL),
    ("sat_order_payment_erp_load", vault_sql.SAT_ORDER_PAYMENT_ERP_SQL),
    ("sat_product_ecommerce_load", vault_sql.SAT_PRODUCT_ECOMMERCE_SQL),
    ("sat_seller_ecommerce_load", vault_sql.SAT_SELLER_ECOMMERCE_SQL),
    ("same_as_customer_load", vault_sql.SAME_AS_CUSTOMER_SQL),
    ("same_as_phone_load", vault_sql.SAME_AS_PHONE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, medium, name, sql):
    assert_same(getattr(vault_jobs, name)(spark, medium), sql, medium)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql_on_odd_tables(spark, odd, name, sql):
    assert_same(getattr(vault_jobs, name)(spark, odd), sql, odd)
