"""From crawled documents to token ids: the stages of preparing a training corpus.

Each stage reads what the one before it wrote, so a lost executor costs at most
the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import language, mixture, near_copies, pieces, pseudonyms
from tributary.llm.texts import read_table, written

#: A text whose n-grams agree with no profile better than this is in none of the known languages.
LEAST_LANGUAGE_SCORE = 0.25
#: Words that a worker process keeps from encoding; its memory is also needed by other stages.
REMEMBERED_WORDS = 50_000


def _set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[str], list[Column]]:
    """Documents whose columns cannot clash with what an operator adds: the ones it needs, and all under new names.

    Also returns those names, and the expressions that give the columns their own names back.
    """
    names = [f"_kept_{i}" for i in range(len(docs.columns))]
    renamed = [F.col(c).alias(name) for c, name in zip(docs.columns, names)]
    return docs.select(*needed, *renamed), names, [F.col(name).alias(c) for c, name in zip(docs.columns, names)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, missing and empty texts among them, and those far from every language profile."""
    profiles = language.learn_profiles(docs)
    rows, names, back = _set_aside(docs, "text")
    found = language.identify(rows, profiles, keep=tuple(names))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(known).select(*back)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, or any if none has an id.

    Ids may be missing or repeated, even with another text, so a hash of id and text tells rows apart.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    joined = near_copies.join_near_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    classes = written(spark, joined.groupBy(F.col("doc_id").alias("_row")).agg(F.min("class_id").alias("class_id")), "copy-classes")
    ids = rows.groupBy("_row").agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row"))["_row"]
    kept = classes.join(ids, "_row").groupBy("class_id").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms; missing texts stay missing and empty ones empty."""
    rows, names, back = _set_aside(docs, "text")
    replaced = pseudonyms.pseudonymise(rows, pseudonyms.secret_key(), keep=names)
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return replaced.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else own for c, own in zip(docs.columns, back)])


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents by target weights; one drawn for two epochs appears twice, one without words never."""
    rows, _, back = _set_aside(docs, "doc_id", "text", "lang", "source")
    return mixture.mix(rows.withColumn("domain", mixture.domain())).select(*back)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every drawn document; a missing or empty text has the end id alone."""
    return pieces.encode_documents(docs, outputs="ids", keep=("doc_id", "lang", "source"), remembered=REMEMBERED_WORDS).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", replace_personal_data),
    ("mixture", draw_mixture),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), f"corpus-{name}")
    return docs
