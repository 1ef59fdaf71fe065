"""Parsing text timestamps and money as the source systems write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.keys import col_of

# Purchase times: a plain form and an ISO form with microseconds, both UTC.
PURCHASE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
# Plain decimal text: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_utc(text: Column | str, formats=PURCHASE_TIME_FORMATS) -> Column:
    """Parse text in one of the formats as a UTC time; other text is NULL.

    An explicit zero offset is appended, so the result does not depend on
    the session time zone.
    """
    stamped = F.concat(col_of(text), F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(stamped, F.lit(f"{fmt}X")) for fmt in formats])


def parse_money(text: Column | str) -> Column:
    """Plain decimal text rounded half-up to cents; commas, blanks, NaN are NULL."""
    c = col_of(text).cast("string")
    exact = F.when(c.rlike(PLAIN_DECIMAL), c).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
