"""Reference SQL for the text jobs, in DuckDB."""

from __future__ import annotations

from tributary.plans.sql_parts import SOURCE_DATE, md5_uniform, norm

FULL_NAME_SQL = """
SELECT crm_customer_id, landing_file,
       nullif(concat_ws(' ', nullif(first_name, ''), nullif(middle_name, ''), nullif(last_name, '')), '') AS full_name_built
FROM crm_customers
"""

_KEY = norm("crm_customer_id")
_HANDLE = f"CAST(10 + (CAST(('0x' || substr(md5(k), 1, 8)) AS UBIGINT) % 990) AS VARCHAR)"
_NAMES = f"""CASE WHEN f IS NOT NULL AND l IS NOT NULL THEN [
  concat_ws(' ', f, nullif(m, ''), l), f || ' ' || l,
  CASE WHEN m IS NOT NULL AND m <> '' THEN f || ' ' || left(m, 1) || '. ' || l END,
  f || ' ' || left(l, 1) || '.', left(f, 1) || '. ' || l, left(f, 1) || ' ' || l, l || ', ' || f, f, l,
  lower(f) || lower(l), lower(f) || '_' || lower(l), lower(f) || {_HANDLE}] END"""
_DIGITS = "regexp_replace(p, '[^0-9]', '', 'g')"
_PHONES = f"""CASE WHEN p IS NOT NULL THEN CASE WHEN length({_DIGITS}) < 11 THEN [{_DIGITS}] ELSE [
  '+55 (' || substr({_DIGITS}, 1, 2) || ') ' || substr({_DIGITS}, 3, 5) || '-' || substr({_DIGITS}, 8),
  '(' || substr({_DIGITS}, 1, 2) || ') ' || substr({_DIGITS}, 3, 5) || '-' || substr({_DIGITS}, 8),
  {_DIGITS}, substr({_DIGITS}, 1, 2) || ' ' || substr({_DIGITS}, 3)] END END"""
_STREETS = """CASE WHEN s IS NOT NULL THEN [s, replace(s, 'Rua', 'R.'), replace(s, 'Avenida', 'Av.'),
  replace(s, 'Travessa', 'Tv.'), upper(s), lower(s)] END"""

CONTACT_VARIANTS_SQL = f"""
WITH b AS (
  SELECT DISTINCT {_KEY} AS k, first_name AS f, middle_name AS m, last_name AS l, phone AS p, street AS s FROM crm_customers
), v AS (
  SELECT k, 'name' AS kind, unnest({_NAMES}) AS variant FROM b
  UNION ALL SELECT k, 'phone', unnest({_PHONES}) FROM b
  UNION ALL SELECT k, 'address', unnest({_STREETS}) FROM b
)
SELECT DISTINCT k AS crm_customer_id, kind, variant FROM v WHERE variant IS NOT NULL
"""

SYSTEM_SAMPLE_SQL = f"""
WITH k AS (SELECT DISTINCT {_KEY} AS crm_customer_id FROM crm_customers),
u AS (SELECT crm_customer_id, {md5_uniform("'42|' || crm_customer_id")} AS u FROM k)
SELECT crm_customer_id, s.system, u
FROM u JOIN (VALUES ('crm', 1.00), ('erp', 0.90), ('ecommerce', 0.80), ('loyalty', 0.35)) s(system, fraction)
  ON u.u < s.fraction
"""


def _u(salt: str) -> str:
    return md5_uniform(f"'42|{salt}|' || crm_customer_id")


INJECT_DEFECTS_SQL = f"""
WITH st AS (
  SELECT * REPLACE ({_KEY} AS crm_customer_id) FROM crm_customers
  WHERE {SOURCE_DATE} = (SELECT min({SOURCE_DATE}) FROM crm_customers)
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY landing_file) = 1
), p AS (SELECT *, string_split_regex(trim(full_name), ' +') AS pieces FROM st)
SELECT crm_customer_id,
       CASE WHEN full_name IS NULL THEN NULL
            WHEN {_u('upper')} < 0.15 THEN upper(full_name)
            WHEN {_u('abbrev')} < 0.20 AND len(pieces) >= 2 THEN pieces[1] || ' ' || left(pieces[-1], 1) || '.'
            ELSE full_name END AS full_name,
       CASE WHEN {_u('middle')} < 0.30 THEN NULL ELSE middle_name END AS middle_name,
       CASE WHEN {_u('email')} < 0.02 THEN regexp_replace(email, '^([^@]*)@', '\\1@@') ELSE email END AS email,
       CASE WHEN {_u('phone')} < 0.05 THEN NULL ELSE phone END AS phone
FROM p
"""
