"""Identity resolution over a folder of landing extracts, with the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.resolution import Identities, resolve, resolve_members
from tributary.plans.sql_parts import norm
from tributary.sources.landing import read_table
from tributary.sources.sinks import set_aside
from tributary.sources.storage import run_folder


def resolve_all(spark: SparkSession, base_dir: str, review_root: str) -> DataFrame:
    """Every ERP, web and loyalty identity with its CRM customer; ambiguous ones go to ``review_root``."""

    def table(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    customers = Identities("crm", table("crm_customers"), "crm_customer_id", {"TAX_ID": "cpf", "EMAIL": "email", "PHONE": "phone"})
    erp = Identities("erp", table("erp_customers"), "erp_customer_id", {"TAX_ID": "cpf", "EMAIL": "invoice_email"})
    web_evidence = {"EMAIL": "email_address", "PHONE": "phone_number"}
    web = Identities("ecommerce", table("ecommerce_customers"), "ecommerce_customer_id", web_evidence)
    resolved = set_aside(spark, resolve(spark, customers, [erp, web], review_root), "resolution")
    accounts = resolved.filter(F.col("system") == erp.system)
    return resolved.unionByName(resolve_members(table("loyalty_customers"), table("loyalty_links"), accounts))


def identity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The CRM customer behind each identity of the other systems, with method and confidence of the match."""
    return resolve_all(spark, base_dir, run_folder(spark, "identity-review"))


_TAX_ID = "regexp_replace({0}, '[^0-9]', '', 'g')"
_PHONE = "CASE WHEN length(" + _TAX_ID + ") >= 11 THEN right(" + _TAX_ID + ", 11) END"
_EVIDENCE = (
    ("crm", "crm_customers", "crm_customer_id", "TAX_ID", _TAX_ID.format("cpf")),
    ("crm", "crm_customers", "crm_customer_id", "EMAIL", norm("email")),
    ("crm", "crm_customers", "crm_customer_id", "PHONE", _PHONE.format("phone")),
    ("erp", "erp_customers", "erp_customer_id", "TAX_ID", _TAX_ID.format("cpf")),
    ("erp", "erp_customers", "erp_customer_id", "EMAIL", norm("invoice_email")),
    ("ecommerce", "ecommerce_customers", "ecommerce_customer_id", "EMAIL", norm("email_address")),
    ("ecommerce", "ecommerce_customers", "ecommerce_customer_id", "PHONE", _PHONE.format("phone_number")),
)
_VALUES = " UNION ".join(
    f"SELECT '{system}' AS system, {norm(key)} AS id, '{kind}' AS kind, {value} AS value FROM {table}"
    for system, table, key, kind, value in _EVIDENCE
)

#: Pairs of identities and their remaining candidates; it compares all pairs that share a value.
REMAINING_CANDIDATES_SQL = f"""
WITH v AS (SELECT * FROM ({_VALUES}) WHERE id <> '' AND value <> ''),
k AS (SELECT system, id, list(DISTINCT kind) AS kinds FROM v GROUP BY system, id),
p AS (
  SELECT s.system, s.id, c.id AS crm, list_sort(list(DISTINCT s.kind)) AS methods
  FROM v s JOIN v c ON c.system = 'crm' AND s.system <> 'crm' AND s.kind = c.kind AND s.value = c.value
  GROUP BY s.system, s.id, c.id
), q AS (
  SELECT p.*, len(methods) / len(list_intersect(a.kinds, b.kinds)) AS match_score
  FROM p JOIN k a ON a.system = p.system AND a.id = p.id JOIN k b ON b.system = 'crm' AND b.id = p.crm
  WHERE list_contains(methods, 'TAX_ID') OR NOT (list_contains(a.kinds, 'TAX_ID') AND list_contains(b.kinds, 'TAX_ID'))
)
SELECT * FROM q
QUALIFY rank() OVER (PARTITION BY system, id ORDER BY list_contains(methods, 'TAX_ID') DESC,
                     list_contains(methods, 'EMAIL') DESC, list_contains(methods, 'PHONE') DESC) = 1
"""

IDENTITY_RESOLUTION_SQL = f"""
WITH i AS (
  SELECT DISTINCT 'erp' AS system, {norm('erp_customer_id')} AS source_id FROM erp_customers
  UNION SELECT DISTINCT 'ecommerce', {norm('ecommerce_customer_id')} FROM ecommerce_customers
), r AS ({REMAINING_CANDIDATES_SQL}),
m AS (
  SELECT i.system, source_id, count(crm) AS n, any_value(crm) AS crm, any_value(methods) AS methods, any_value(match_score) AS score
  FROM i LEFT JOIN r ON r.system = i.system AND r.id = source_id WHERE source_id <> '' GROUP BY i.system, source_id
), d AS (
  SELECT system, source_id, CASE n WHEN 0 THEN 'UNMATCHED' WHEN 1 THEN 'MATCHED' ELSE 'AMBIGUOUS' END AS status,
         CASE WHEN n = 1 THEN crm END AS crm_customer_id, CASE WHEN n = 1 THEN methods ELSE [] END AS methods,
         CASE WHEN n = 1 THEN score END AS match_score
  FROM m
), l AS (
  SELECT {norm('loyalty_customer_id')} AS id, {norm('erp_customer_id')} AS account FROM loyalty_links
  QUALIFY row_number() OVER (PARTITION BY {norm('loyalty_customer_id')} ORDER BY linked_at DESC, link_id DESC) = 1
)
SELECT * FROM d
UNION ALL
SELECT 'loyalty', c.id, coalesce(d.status, 'UNMATCHED'), d.crm_customer_id, coalesce(d.methods, []), d.match_score
FROM (SELECT DISTINCT {norm('loyalty_customer_id')} AS id FROM loyalty_customers) c
LEFT JOIN l ON l.id = c.id LEFT JOIN d ON d.system = 'erp' AND d.source_id = l.account
WHERE c.id <> ''
"""
