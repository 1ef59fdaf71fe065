"""Mixing sources to target weights through a tree of domains, languages and sources.

Each node of the tree passes its token budget to its children in proportion to
their weights.  A child that lacks the text to use its share, even when it is
repeated for the allowed number of epochs, gets what it can use; the shortage
goes to its siblings first, and only what they cannot use either goes back to
the level above.  Each source then gives whole epochs of its documents and, of one more epoch
in an order set by the seed, the longest start that fits the rest of its budget.

Everything runs as Spark expressions.  A source is never sorted as a whole: its
documents fall into cells along the seeded order, cell totals show where the
budget ends, and only the cell at that place is sorted, without its texts.  Documents are then
drawn where they lie.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.texts import read_table, written

LEVELS = ("domain", "lang", "source")
#: Weights by level and value; a value that is not listed weighs 1.
WEIGHTS: Mapping[str, Mapping[str, float]] = {"domain": {"prose": 9, "table": 1}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2}}
#: Tokens to draw, as a share of all tokens there are.
BUDGET_SHARE = 0.75
MAX_EPOCHS = 2
SEED = 17
#: Steps along the seeded order at which the tokens of a source are added up.
CELLS = 4096
UNKNOWN = "unknown"


def domain() -> Column:
    """Kind of text: rows of cells, or prose."""
    return F.when(F.regexp_count("text", F.lit(r" \| ")) >= 5, "table").otherwise("prose")


def tokens() -> Column:
    """Words of a text, as the measure of its size."""
    return F.coalesce(F.size(F.filter(F.split("text", r"\s+"), lambda word: word != "")), F.lit(0)).cast("bigint")


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``budget`` to nodes with ``weight``, ``capacity`` and their parent's ``offered`` tokens.

    All children are filled to one common level of tokens per weight, except
    those that are full before.  The level is the highest that results from
    taking the children that fill up first as full.
    """
    siblings = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("level", (F.col("offered") - before) / rest)
    level = F.max("level").over(Window.partitionBy(*parent))
    return levels.withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * level)).drop("level")


def budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int
) -> DataFrame:
    """Token budget of each leaf, from leaves with their ``tokens``."""
    barred = [F.col(level) == value for level in levels for value, weight in weights.get(level, {}).items() if not weight]
    able = leaves.withColumn("capacity", F.when(reduce(Column.__or__, barred, F.lit(False)), 0).otherwise(F.col("tokens") * max_epochs))
    total = leaves.agg((F.sum("tokens") * budget_share).alias("budget")).withColumn("root", F.lit(0))
    offered, above = total, ["root"]
    for depth, level in enumerate(levels, 1):
        path = ["root", *levels[:depth]]
        listed = [(F.col(level) == value, float(weight)) for value, weight in weights.get(level, {}).items()]
        weight = reduce(lambda done, one: done.when(*one), listed[1:], F.when(*listed[0])).otherwise(1.0) if listed else F.lit(1.0)
        nodes = able.withColumn("root", F.lit(0)).groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", weight).withColumn("node", F.col(level)).filter("weight > 0")
        nodes = nodes.join(offered.withColumnRenamed("budget", "offered"), above)
        offered, above = share_out(nodes, above).select(*path, "budget"), path
    return leaves.join(offered.drop("root"), list(levels))


def mix(
    documents: DataFrame,
    levels: Sequence[str] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The drawn documents, one row for each epoch that has them, with ``n_tokens`` and ``epoch`` from 1.

    ``documents`` needs ``doc_id``, ``text`` and the levels; a missing level value counts as
    "unknown" for the budget and stays missing in the result.  Documents without
    words have no tokens and are never drawn.  Rows with equal ``doc_id`` are
    drawn together or not at all.  The same seed draws the same documents
    however the rows are partitioned.  Columns of the input named ``n_tokens`` or ``epoch`` are replaced.
    """
    spark = documents.sparkSession
    keys = [f"_{level}" for level in levels]
    place = F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), "doc_id"), F.lit(11)) / float(2**53)
    placed = documents.select(
        "*",
        *[F.coalesce(F.col(level), F.lit(UNKNOWN)).alias(key) for level, key in zip(levels, keys)],
        place.alias("_place"),
        F.floor(place * CELLS).alias("_cell"),
    )
    cells = placed.groupBy(*keys, "_cell").agg(F.sum(tokens()).alias("tokens"))
    cells = written(spark, cells.filter("tokens > 0"), "mixture-cells")

    leaves = cells.groupBy(*[F.col(key).alias(level) for level, key in zip(levels, keys)]).agg(F.sum("tokens").alias("tokens"))
    shared = budgets(leaves, levels, weights, budget_share, max_epochs).select(
        *[F.col(level).alias(key) for level, key in zip(levels, keys)],
        F.floor(F.col("budget") / F.col("tokens")).alias("_epochs"),
        F.floor(F.col("budget") % F.col("tokens")).alias("_rest"),
    )
    order = Window.partitionBy(*keys).orderBy("_cell")
    ended = (
        cells.withColumn("_end", F.sum("tokens").over(order))
        .join(shared, keys)
        .groupBy(*keys, "_epochs", "_rest")
        .agg(
            F.min(F.when(F.col("_end") > F.col("_rest"), F.col("_cell"))).alias("_last_cell"),
            F.coalesce(F.max(F.when(F.col("_end") <= F.col("_rest"), F.col("_end"))), F.lit(0)).alias("_before"),
        )
    )
    ended = written(spark, ended, "mixture-budgets")

    last = (
        placed.select(*keys, "_place", "_cell", "text")
        .join(ended, keys)
        .filter(F.col("_cell") == F.col("_last_cell"))
        .select(*keys, "_place", "_before", "_rest", tokens().alias("n"))
    )
    so_far = F.col("_before") + F.sum("n").over(Window.partitionBy(*keys).orderBy("_place"))
    limits = (
        last.withColumn("_so_far", so_far)
        .filter(F.col("_so_far") <= F.col("_rest"))
        .groupBy(*keys)
        .agg(F.max("_place").alias("_limit"))
    )
    chosen = written(
        spark,
        ended.join(limits, keys, "left").select(
            *keys, "_epochs", F.coalesce("_limit", F.col("_last_cell") / CELLS - 2.0**-54, F.lit(1.0)).alias("_limit")
        ),
        "mixture-limits",
    )
    drawn = placed.join(chosen, keys).withColumn("n_tokens", tokens()).filter("n_tokens > 0")
    times = (F.col("_epochs") + (F.col("_place") <= F.col("_limit")).cast("int")).cast("int")
    return (
        drawn.withColumn("_times", times)
        .filter("_times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*[c for c in documents.columns if c not in ("n_tokens", "epoch")], "n_tokens", "epoch")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for training, with their place in the tree."""
    documents = read_table(spark, folder, "documents").withColumn("domain", domain())
    return mix(documents).select("doc_id", *LEVELS, "n_tokens", "epoch")
