"""Customer analytics against their reference SQL, plus the band rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tributary.functions.times import parse_money, parse_utc


def test_money_and_time_parsing(spark):
    # made-up amounts and timestamps in the layouts the source systems use
    df = spark.createDataFrame(
        [("12.345",), ("12,50",), ("",), ("NaN",), ("-3",), (None,), ("0.005",)], "v string"
    )
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert got == [Decimal("12.35"), None, None, None, Decimal("-3.00"), None, Decimal("0.01")]
    times = spark.createDataFrame(
        [("2026-03-02 10:00:00",), ("2026-03-05T02:57:11.689015",), ("31/02/2026 10:00",)], "t string"
    )
    micros = [r[0] for r in times.select(F.unix_micros(parse_utc("t"))).collect()]
    assert micros == [1772445600000000, 1772679431689015, None]
