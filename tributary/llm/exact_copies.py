"""Exact deduplication of texts that stays even when one text holds a third of all rows.

Copies are combined in three stages, and each compares the full content, not only a digest:

1. Every task combines the equal texts that it reads.
2. What the tasks found is merged by digest and content.  A digest with a large share of
   the rows is dealt over salts, so no task gets all of its rows.
3. The winners of the salts are combined into one for each text.

Texts are shuffled once, equal ones of a task as a single row.  The rows then learn
their group by digest alone; should different texts ever share a digest, their rows are matched by
content instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import read_table, written

SALTS = 64
#: A digest is salted from one row in this many on, so at most this many digests are.
HOT_SHARE = 2_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(texts: DataFrame, *keys: str) -> DataFrame:
    return texts.groupBy(*keys).agg(F.max("last_id").alias("last_id"), F.sum("copies").alias("copies"))


def combine_copies(texts: DataFrame, hot: DataFrame) -> DataFrame:
    """``digest``, ``content``, largest id ``last_id`` and number of ``copies`` of each different text.

    ``hot`` lists the digests to salt, at most ``HOT_SHARE``, so it is safe to broadcast.
    """
    rows = texts.select("digest", "content", F.col("doc_id").alias("last_id"), F.lit(1).cast("bigint").alias("copies"))
    hot = F.broadcast(hot.select("digest"))
    even = _combined(rows.join(hot, "digest", "left_anti"), "digest", "content")
    salted = rows.join(hot, "digest").withColumn("salt", F.spark_partition_id() % SALTS)
    winners = _combined(salted, "digest", "salt", "content")
    return even.unionByName(_combined(winners, "digest", "content"))


def _judged(rows: DataFrame) -> DataFrame:
    """Rows with ``keep_id``, ``group_size`` and ``kept``, from rows joined with their group; alone without one."""
    alone = F.col("copies").isNull()
    return rows.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last_id")).alias("keep_id"),
        F.when(alone, 1).otherwise(F.col("copies")).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("last_row"))).alias("kept"),
        "text_sha256",
    )


def mark_copies(documents: DataFrame, digest=sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Of equal texts the row with the largest ``doc_id`` is kept; if that row is repeated, one of
    its repeats.  Rows without an id are kept only if no equal text has one, and then one of them.
    A missing text counts as empty.  Other columns are left out, whatever their names.
    ``digest`` finds candidates and may be any function of the text.
    """
    spark = documents.sparkSession
    content = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", content.alias("content")).withColumn("digest", digest(F.col("content")))
    rows = texts.select("doc_id", "digest", sha256(F.col("content")).alias("text_sha256"))
    rows = written(spark, rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    last = F.max(F.struct("doc_id", "row"))["row"].alias("last_row")
    shared = written(spark, rows.groupBy("digest").agg(F.count(F.lit(1)).alias("rows"), last).filter("rows > 1"), "shared-digests")
    hot = shared.filter(F.col("rows") * HOT_SHARE >= rows.count())

    groups = combine_copies(texts, hot).groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.max("last_id").alias("last_id"), F.sum("copies").alias("copies")
    )
    groups = written(spark, groups.filter("copies > 1").join(shared.select("digest", "last_row"), "digest"), "copy-groups")
    clashing = groups.filter("texts > 1").select("digest")

    groups_hot = F.broadcast(groups.join(F.broadcast(hot.select("digest")), "digest", "left_semi"))
    found = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups, "digest", "left")
    found = found.unionByName(rows.join(groups_hot, "digest"))
    if clashing.isEmpty():
        return _judged(found)
    inside = texts.join(clashing, "digest").select("doc_id", "content").withColumn("row", F.monotonically_increasing_id())
    inside = written(spark, inside.withColumn("text_sha256", sha256(F.col("content"))), "clashing-texts")
    own = inside.groupBy("content").agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("copies"), last)
    return _judged(found.filter("texts is null or texts = 1")).unionByName(_judged(inside.join(own, "content")))


def marked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group, its size and the verdict for every document."""
    return mark_copies(read_table(spark, folder, "documents"))
