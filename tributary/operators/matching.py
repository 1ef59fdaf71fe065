"""Preparing customer records for matching and for testing match rules.

Alternative spellings of names, phones and streets, repeatable per-system
samples, and repeatable defects.  Every random choice is a uniform value
derived from an MD5 of a seed, a salt and the key, so results do not depend
on partitioning and any SQL engine can reproduce them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import md5_prefix_int, md5_uniform, norm
from tributary.functions.text import digits

# Street words and the abbreviations other systems use for them.
STREET_ABBREVIATIONS = (("Rua", "R."), ("Avenida", "Av."), ("Travessa", "Tv."))
# Share of customers each system holds.
SYSTEM_FRACTIONS = (("crm", 1.00), ("erp", 0.90), ("ecommerce", 0.80), ("loyalty", 0.35))


def _initial(c: Column) -> Column:
    return F.substring(c, 1, 1)


def name_variants(first: Column, middle: Column, last: Column, key: Column) -> Column:
    """The twelve spellings of a name (eleven without a middle name)."""
    f, m, last_ = first, middle, last
    handle_number = F.lit(10) + F.pmod(md5_prefix_int(key), F.lit(990))
    has_middle = m.isNotNull() & (m != "")
    forms = [
        F.concat_ws(" ", f, F.nullif(m, F.lit("")), last_),
        F.concat_ws(" ", f, last_),
        F.when(has_middle, F.concat(f, F.lit(" "), _initial(m), F.lit(". "), last_)),
        F.concat(f, F.lit(" "), _initial(last_), F.lit(".")),
        F.concat(_initial(f), F.lit(". "), last_),
        F.concat(_initial(f), F.lit(" "), last_),
        F.concat(last_, F.lit(", "), f),
        f,
        last_,
        F.concat(F.lower(f), F.lower(last_)),
        F.concat(F.lower(f), F.lit("_"), F.lower(last_)),
        F.concat(F.lower(f), handle_number.cast("string")),
    ]
    return F.when(f.isNotNull() & last_.isNotNull(), F.array(*forms))


def phone_variants(phone: Column) -> Column:
    """A phone's digits, and with at least 11 digits four common layouts."""
    p = digits(phone)
    layouts = F.array(
        F.concat(F.lit("+55 ("), F.substring(p, 1, 2), F.lit(") "), F.substring(p, 3, 5), F.lit("-"), F.substring(p, 8, 1 << 20)),
        F.concat(F.lit("("), F.substring(p, 1, 2), F.lit(") "), F.substring(p, 3, 5), F.lit("-"), F.substring(p, 8, 1 << 20)),
        p,
        F.concat(F.substring(p, 1, 2), F.lit(" "), F.substring(p, 3, 1 << 20)),
    )
    return F.when(phone.isNotNull(), F.when(F.length(p) < 11, F.array(p)).otherwise(layouts))


def address_variants(street: Column) -> Column:
    """The street as given, with each abbreviation, and in upper and lower case."""
    forms = [street] + [F.replace(street, F.lit(word), F.lit(short)) for word, short in STREET_ABBREVIATIONS]
    forms += [F.upper(street), F.lower(street)]
    return F.when(street.isNotNull(), F.array(*forms))


def contact_variants(
    df: DataFrame,
    key: str = "crm_customer_id",
    first: str = "first_name",
    middle: str = "middle_name",
    last: str = "last_name",
    phone: str = "phone",
    street: str = "street",
) -> DataFrame:
    """One row per distinct (normalised id, kind, variant) of names, phones and streets."""
    base = df.select(
        norm(key).alias(key), F.col(first).alias("f"), F.col(middle).alias("m"), F.col(last).alias("l"),
        F.col(phone).alias("p"), F.col(street).alias("s"),
    ).distinct()
    kinds = F.array(
        F.struct(F.lit("name").alias("kind"), name_variants(F.col("f"), F.col("m"), F.col("l"), F.col(key)).alias("forms")),
        F.struct(F.lit("phone").alias("kind"), phone_variants(F.col("p")).alias("forms")),
        F.struct(F.lit("address").alias("kind"), address_variants(F.col("s")).alias("forms")),
    )
    per_kind = base.select(key, F.explode(kinds).alias("_k")).select(key, "_k.kind", F.explode("_k.forms").alias("variant"))
    return per_kind.filter(F.col("variant").isNotNull()).distinct()


def system_sample(keys: DataFrame, key: str, fractions: Sequence[tuple[str, float]] = SYSTEM_FRACTIONS, seed: int = 42) -> DataFrame:
    """Nested per-system subsets: a key is in a system when its uniform value is below the share."""
    u = md5_uniform(F.lit(str(seed)), F.col(key))
    systems = F.array(*[F.struct(F.lit(s).alias("system"), F.lit(f).alias("fraction")) for s, f in fractions])
    with_u = keys.select(key, u.alias("u"))
    exploded = with_u.select(key, "u", F.explode(systems).alias("_s"))
    return exploded.filter(F.col("u") < F.col("_s.fraction")).select(key, F.col("_s.system").alias("system"), "u")


def inject_defects(df: DataFrame, key: str = "crm_customer_id", seed: int = 42) -> DataFrame:
    """Degrade names, e-mails, phones and middle names at fixed, repeatable rates."""

    def u(salt: str) -> Column:
        return md5_uniform(F.lit(str(seed)), F.lit(salt), F.col(key))

    name = F.col("full_name")
    pieces = F.split(F.trim(name), " +")
    abbreviated = F.concat(F.element_at(pieces, 1), F.lit(" "), F.substring(F.element_at(pieces, -1), 1, 1), F.lit("."))
    full_name = (
        F.when(u("upper") < 0.15, F.upper(name))
        .when((u("abbrev") < 0.20) & (F.size(pieces) >= 2), abbreviated)
        .otherwise(name)
    )
    email = F.when(u("email") < 0.02, F.regexp_replace(F.col("email"), "^([^@]*)@", "$1@@")).otherwise(F.col("email"))
    phone = F.when(u("phone") < 0.05, F.lit(None).cast("string")).otherwise(F.col("phone"))
    middle = F.when(u("middle") < 0.30, F.lit(None).cast("string")).otherwise(F.col("middle_name"))
    return df.select(
        key,
        F.when(name.isNull(), name).otherwise(full_name).alias("full_name"),
        middle.alias("middle_name"),
        email.alias("email"),
        phone.alias("phone"),
    )
