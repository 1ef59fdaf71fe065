"""The configured Raw Data Vault: fifteen objects over the eight landing datasets.

Each object is plain configuration over the generic loaders in
:mod:`tributary.operators.vault`; no table or column name is hard-coded in an
operator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import hash_key
from tributary.functions.text import phone_digits_tail
from tributary.operators.part_link import Parent, PartLink
from tributary.operators.vault import (
    MatchRule,
    Staged,
    stage_dependent_link,
    stage_hub,
    stage_link,
    stage_same_as,
    stage_satellite,
)


@dataclass(frozen=True)
class HubSpec:
    name: str
    prefix: str
    sources: tuple[tuple[str, str, str], ...]  # (table, column, context)


@dataclass(frozen=True)
class LinkSpec:
    name: str
    table: str
    order_column: str
    order_context: str
    roles: tuple[tuple[str, str], ...]  # (customer column, context)


@dataclass(frozen=True)
class DependentLinkSpec:
    name: str
    table: str
    parent_column: str
    parent_context: str
    sequence_column: str


@dataclass(frozen=True)
class SatelliteSpec:
    name: str
    table: str
    parent_hk: str
    context: str
    key_column: str
    exclude: tuple[str, ...]
    sequence_column: str | None = None  # set when the parent is a dependent link


@dataclass(frozen=True)
class SameAsSpec:
    name: str
    rules: tuple[tuple[str, MatchRule], ...]  # (table, rule)


HUBS = (
    HubSpec(
        "hub_customer",
        "customer",
        (
            ("crm_customers", "crm_customer_id", "CRM"),
            ("erp_customers", "erp_customer_id", "ERP"),
            ("ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE"),
            ("loyalty_customers", "loyalty_customer_id", "LOYALTY"),
            ("erp_orders", "erp_customer_id", "ERP"),
            ("erp_orders", "customer_id", "ECOMMERCE"),
        ),
    ),
    HubSpec("hub_order", "order", (("erp_orders", "order_id", "ERP"), ("erp_payments", "order_id", "ERP"))),
    HubSpec("hub_product", "product", (("ecommerce_products", "product_id", "ECOMMERCE"),)),
    HubSpec("hub_seller", "seller", (("ecommerce_sellers", "seller_id", "ECOMMERCE"),)),
)

LINKS = (
    LinkSpec(
        "link_customer_order",
        "erp_orders",
        "order_id",
        "ERP",
        (("erp_customer_id", "ERP"), ("customer_id", "ECOMMERCE")),
    ),
)

DEPENDENT_LINKS = (
    DependentLinkSpec("link_order_payment_occurrence", "erp_payments", "order_id", "ERP", "payment_sequential"),
)

SATELLITES = (
    SatelliteSpec("sat_customer_crm", "crm_customers", "customer_hk", "CRM", "crm_customer_id", ("crm_customer_id",)),
    SatelliteSpec("sat_customer_erp", "erp_customers", "customer_hk", "ERP", "erp_customer_id", ("erp_customer_id",)),
    SatelliteSpec(
        "sat_customer_ecommerce",
        "ecommerce_customers",
        "customer_hk",
        "ECOMMERCE",
        "ecommerce_customer_id",
        ("ecommerce_customer_id",),
    ),
    SatelliteSpec(
        "sat_customer_loyalty", "loyalty_customers", "customer_hk", "LOYALTY", "loyalty_customer_id", ("loyalty_customer_id",)
    ),
    SatelliteSpec(
        "sat_order_erp", "erp_orders", "order_hk", "ERP", "order_id", ("order_id", "customer_id", "erp_customer_id")
    ),
    SatelliteSpec(
        "sat_order_payment_erp",
        "erp_payments",
        "order_payment_hk",
        "ERP",
        "order_id",
        ("payment_sequential", "order_id", "payment_id"),
        sequence_column="payment_sequential",
    ),
    SatelliteSpec(
        "sat_product_ecommerce", "ecommerce_products", "product_hk", "ECOMMERCE", "product_id", ("product_id",)
    ),
    SatelliteSpec("sat_seller_ecommerce", "ecommerce_sellers", "seller_hk", "ECOMMERCE", "seller_id", ("seller_id",)),
)

SAME_AS = (
    SameAsSpec(
        "same_as_link_customer",
        (
            ("crm_customers", MatchRule("crm_customer_id", "CRM", "cpf", "EXACT_CPF")),
            ("erp_customers", MatchRule("erp_customer_id", "ERP", "cpf", "EXACT_CPF")),
            ("crm_customers", MatchRule("crm_customer_id", "CRM", "email", "EXACT_EMAIL")),
            ("ecommerce_customers", MatchRule("ecommerce_customer_id", "ECOMMERCE", "email_address", "EXACT_EMAIL")),
            ("erp_customers", MatchRule("erp_customer_id", "ERP", "invoice_email", "EXACT_EMAIL")),
        ),
    ),
)

# Phone evidence: CRM and web identities whose phones end in the same eleven digits.
PHONE_RULE = "EXACT_PHONE"
PHONE_SAME_AS = SameAsSpec(
    "same_as_link_customer",
    (
        ("crm_customers", MatchRule("crm_customer_id", "CRM", "phone", PHONE_RULE, phone_digits_tail)),
        (
            "ecommerce_customers",
            MatchRule("ecommerce_customer_id", "ECOMMERCE", "phone_number", PHONE_RULE, phone_digits_tail),
        ),
    ),
)

# Order items tie orders to products and sellers; their extract has no landing files.
ORDER_ITEMS = PartLink(
    "link_order_item",
    "sat_order_item",
    "order_item_hk",
    (
        Parent("hub_order", "order", "order_id", "ERP"),
        Parent("hub_product", "product", "product_id", "ECOMMERCE"),
        Parent("hub_seller", "seller", "seller_id", "ECOMMERCE"),
    ),
    "order_item_id",
    "item_sequence_bk",
    ("price", "freight_value", "shipping_limit_date"),
    "ecommerce",
)

OBJECTS = {spec.name: spec for spec in (*HUBS, *LINKS, *DEPENDENT_LINKS, *SATELLITES, *SAME_AS)}

# Load tiers: parents first; the payment satellite follows its link.
TIERS = (
    tuple(s.name for s in HUBS),
    tuple(s.name for s in (*LINKS, *DEPENDENT_LINKS, *SAME_AS))
    + tuple(s.name for s in SATELLITES if s.sequence_column is None),
    tuple(s.name for s in SATELLITES if s.sequence_column is not None),
)


def source_tables(spec) -> list[tuple[str, str]]:
    """(table, column) of every column that an object's configuration names."""
    if isinstance(spec, HubSpec):
        return [(table, column) for table, column, _ in spec.sources]
    if isinstance(spec, LinkSpec):
        return [(spec.table, column) for column in (spec.order_column, *(c for c, _ in spec.roles))]
    if isinstance(spec, DependentLinkSpec):
        return [(spec.table, spec.parent_column), (spec.table, spec.sequence_column)]
    if isinstance(spec, SatelliteSpec):
        return [(spec.table, column) for column in (spec.key_column, spec.sequence_column) if column]
    return [(table, column) for table, rule in spec.rules for column in (rule.id_column, rule.value_column)]


def stage_object(spec, bronze: Callable[[str], DataFrame], columns: Sequence[str] | None = None) -> Staged:
    """Stage one configured object from Bronze frames looked up by table name; a satellite with some ``columns`` only, if given."""
    if isinstance(spec, HubSpec):
        return stage_hub(spec.name, spec.prefix, [(bronze(t), c, ctx) for t, c, ctx in spec.sources])
    if isinstance(spec, LinkSpec):
        return stage_link(spec.name, bronze(spec.table), spec.order_column, spec.order_context, spec.roles)
    if isinstance(spec, DependentLinkSpec):
        return stage_dependent_link(
            spec.name, bronze(spec.table), spec.parent_column, spec.parent_context, spec.sequence_column
        )
    if isinstance(spec, SatelliteSpec):
        df = bronze(spec.table)
        key = F.col(spec.key_column)
        parent = hash_key(F.lit(spec.context), key)
        parts = [key]
        if spec.sequence_column is not None:
            parent = hash_key(parent, F.col(spec.sequence_column))
            parts.append(F.col(spec.sequence_column))
        return stage_satellite(spec.name, df, spec.parent_hk, parent, parts, spec.exclude, spec.context.lower(), columns)
    if isinstance(spec, SameAsSpec):
        return stage_same_as(spec.name, [(bronze(t), rule) for t, rule in spec.rules])
    raise TypeError(f"unknown vault object spec {spec!r}")
