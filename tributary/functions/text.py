"""Text column functions: name building, phone digits and mojibake repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.keys import col_of

# Characters that mark UTF-8 text misread as Latin-1.
MOJIBAKE_MARKERS = "[ÃÂâ]"
# Every character in U+0000 to U+00FF, so the text encodes as Latin-1 bytes.
LATIN1_ONLY = "^[\\x{0000}-\\x{00FF}]*$"


def join_name(*parts: Column | str) -> Column:
    """Parts joined by single spaces, leaving out NULL or empty ones.

    The result is NULL when every part is NULL or empty.
    """
    kept = [F.nullif(col_of(p), F.lit("")) for p in parts]
    joined = F.concat_ws(" ", *kept)
    return F.nullif(joined, F.lit(""))


def digits(c: Column | str) -> Column:
    """Only the digits of a value."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def phone_digits_tail(c: Column | str, size: int = 11) -> Column:
    """The last ``size`` digits of a phone, or NULL when it has fewer."""
    d = digits(c)
    return F.when(F.length(d) >= size, F.substring(d, -size, size))


def repair_text(c: Column | str) -> Column:
    """Re-decode UTF-8 text that was misread as Latin-1.

    A value changes only when it holds a marker character, every character
    fits in one Latin-1 byte, and those bytes form valid UTF-8.  Valid text
    such as ``SÃO`` or ``Câmara`` is left alone.  The Latin-1 test runs first
    because encoding a character outside Latin-1 would fail.
    """
    column = col_of(c)
    candidate = column.rlike(MOJIBAKE_MARKERS) & column.rlike(LATIN1_ONLY)
    decoded = F.try_validate_utf8(F.encode(column, "ISO-8859-1").cast("string"))
    return F.when(candidate, F.coalesce(decoded, column)).otherwise(column)


def repair_mojibake(df: DataFrame) -> DataFrame:
    """Apply :func:`repair_text` to every string column of a table."""
    return df.select(
        *[
            repair_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
