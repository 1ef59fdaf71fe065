"""Key normalisation and hashing.

Every vault key and hashdiff is built the same way: each value is rendered as
text, trimmed of outer spaces and upper-cased (``norm``); NULL becomes ``^^``;
the parts are joined with ``||`` and hashed with SHA-256 (lower-case hex).
Inner hashes are normalised too, so a link hashes the upper-cased hex of its
parents.  All of it is built from Spark's own column functions, so it runs
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholder for a NULL part and the separator between parts of a hash input.
NULL_TOKEN = "^^"
SEPARATOR = "||"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Text of a value, outer spaces trimmed, upper-cased; NULL stays NULL."""
    return F.upper(F.trim(col_of(c).cast("string")))


def utc_text(c: Column | str) -> Column:
    """Render a timestamp as UTC text ``yyyy-MM-dd HH:mm:ss[.fraction]``.

    The fraction keeps no trailing zeros and is left out when zero.  The
    rendering is computed from epoch microseconds, so it does not depend on
    the session time zone.
    """
    us = F.unix_micros(col_of(c))
    tod = F.pmod(us, F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - tod) / F.lit(_MICROS_PER_DAY)).cast("int"))
    hh = F.floor(tod / F.lit(_MICROS_PER_HOUR))
    mi = F.floor(F.pmod(tod, F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE))
    ss = F.floor(F.pmod(tod, F.lit(_MICROS_PER_MINUTE)) / F.lit(_MICROS_PER_SECOND))
    frac = F.pmod(tod, F.lit(_MICROS_PER_SECOND))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    )
    text = F.concat(
        day.cast("string"),
        F.lit(" "),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mi.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
        frac_text,
    )
    return F.when(us.isNull(), F.lit(None).cast("string")).otherwise(text)


def as_text(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Text form of a value for hashing.

    Decimals keep their scale, dates are ``yyyy-MM-dd``, timestamps are UTC
    text without trailing zeros and booleans are ``true``/``false``.
    """
    column = col_of(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(data_type, T.TimestampNTZType):
            return column.cast("string")
        return utc_text(column)
    return column.cast("string")


def key_text(*parts: Column | str) -> Column:
    """The normalised parts joined by ``||``: as good a key as their hash, and mostly much shorter."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(norm(p), F.lit(NULL_TOKEN)) for p in parts])


def hash_key(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the normalised parts joined by ``||``."""
    return F.sha2(key_text(*parts), 256)


def hash_typed(columns: list[tuple[Column, T.DataType]]) -> Column:
    """Hash of typed values, each rendered by :func:`as_text` first."""
    return hash_key(*[as_text(c, t) for c, t in columns])


def is_blank(c: Column | str) -> Column:
    """True when a normalised key part is NULL or empty."""
    n = norm(c)
    return n.isNull() | (n == F.lit(""))


def md5_uniform(*parts: Column | str) -> Column:
    """Repeatable uniform value in [0, 1) from the first 8 hex digits of MD5.

    The parts are joined with ``|``; the same value is easy to reproduce in
    SQL engines, unlike Spark's internal hash functions.
    """
    text = F.concat_ws("|", *[col_of(p).cast("string") for p in parts])
    return md5_prefix_int(text) / F.lit(4294967296.0)


def md5_prefix_int(text: Column) -> Column:
    """The first 8 hex digits of MD5 of a text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
