"""Gap-free sequence numbers without a single-partition window.

Rows are range-partitioned on the ordering, so partition ``i`` holds only
rows that sort before those of partition ``i + 1``.  The partitioned rows are
checkpointed to the shared checkpoint folder, which pins which row is in
which partition even if an executor is lost and work is redone.  Rows are
then counted per partition, the counts (one per partition) are turned into
running offsets, and each row gets its row number within its partition plus
that offset.  Every step but the tiny offsets table runs in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq", start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order``; the order must be total."""
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.row_number().over(within) + F.col("_offset") + F.lit(start - 1)).cast("long")
    ).drop("_part", "_offset")
