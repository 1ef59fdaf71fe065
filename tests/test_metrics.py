"""Counts observed while rows are written."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tributary.sources.metrics import observed_count


def test_counts_rows_and_tells_dropped_observations_from_failures(spark, tmp_path):
    rows = spark.range(9).withColumn("k", F.col("id") % 3)
    counted, dropped = Observation(), Observation()
    count = F.count(F.lit(1)).alias("rows")
    rows.observe(counted, count).write.parquet(f"{tmp_path}/rows")
    assert observed_count(counted, "rows") == 9
    none = rows.filter("id > 100").groupBy("k").count()
    rows.groupBy("k").agg(F.max("id")).observe(dropped, count).join(none, "k").write.parquet(f"{tmp_path}/none")
    assert observed_count(dropped, "rows") is None
    with pytest.raises(PySparkException):
        observed_count(Observation(), "rows")
