"""What the text operators share: reading tables, folds, and functions of one text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.storage import run_folder

_SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.int32()): "array<int>",
    pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.string()): "array<string>",
}

#: Characters of text whose results a task gathers before it passes them on.
PART_CHARS = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def sample_by_hash(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run and for every partitioning."""
    return frame.orderBy(F.xxhash64(key), key).limit(rows)


def written(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = run_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def map_texts(
    frame: DataFrame,
    prepare: Callable[[], Callable[..., Sequence[Any]]],
    outputs: Sequence[tuple[str, pa.DataType]],
    keep: Iterable[str] = ("doc_id",),
    text: str = "text",
    inputs: Sequence[str] = (),
    chars_together: int = 0,
) -> DataFrame:
    """Columns ``keep`` and, for each row, what a function returns for its whole text.

    ``prepare`` runs once per task and returns that function; it gets "" for a
    missing text, followed by the values of the columns ``inputs``.  ``outputs`` names the
    returned values and their Arrow types.  Results leave a task whenever the texts behind
    them reach ``PART_CHARS``, so a task never holds the results of many long texts.

    With ``chars_together``, the function gets a list of texts that have about so many characters
    and returns a list with the values of each.
    """
    keep, first = list(keep), len(list(keep))
    types = {field.name: field.dataType.simpleString() for field in frame.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{n}` {_SPARK_TYPES[t]}" for n, t in outputs])
    names = keep + [name for name, _ in outputs]
    most = chars_together or PART_CHARS

    def part(batch: pa.RecordBatch, start: int, values: Sequence[Sequence[Any]]) -> pa.RecordBatch:
        arrays = [batch.column(i).slice(start, len(values)) for i in range(first)]
        arrays += [pa.array(column, kind) for column, (_, kind) in zip(zip(*values), outputs)]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = prepare()
        finish = of_text if chars_together else lambda values: values
        for batch in batches:
            start, chars, values = 0, 0, []
            for row in range(batch.num_rows):
                own = batch.column(first)[row].as_py() or ""
                more = (batch.column(i)[row].as_py() for i in range(first + 1, batch.num_columns))
                values.append(own if chars_together else of_text(own, *more))
                chars += len(own)
                if chars >= most:
                    yield part(batch, start, finish(values))
                    start, chars, values = row + 1, 0, []
            if values:
                yield part(batch, start, finish(values))

    others = [F.col(c).alias(f"_input_{i}") for i, c in enumerate(inputs)]
    return frame.select(*keep, F.col(text).alias("_text"), *others).mapInArrow(run, schema)
