"""Applying the change feed as a stream.

Each event is applied once however often it is delivered, and no event is
dropped for being late (there is no watermark).  Files of deliveries arrive
in delivery order; every micro-batch is handled in ``foreachBatch`` with
explicit, stored state:

* the batch's deliveries are reduced to the earliest per ``event_id``, and
  those not seen in earlier batches are stored in an event log, one folder
  per batch;
* the new events are aggregated per customer (latest value of each column by
  event order, and the number of events) into one small partial per batch.

Partials merge associatively (latest wins, counts add), so the current
state is an aggregate over all partials.  Both folders are named by batch
id and a batch only compares itself with earlier batches, so a retried batch
rewrites the same result; the stream's checkpoint records which files were
applied, so a restart resumes with the next file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import norm
from tributary.operators.changes import dedupe_events, latest_event
from tributary.sources.sinks import read_if_exists

CONTACT_TYPES = ("phone_change", "email_change", "address_change")


def contact_aggregates(events: DataFrame) -> DataFrame:
    """Per customer: the latest phone, e-mail and address events and the count of events."""
    t = F.col("event_type")
    return events.groupBy("customer_id").agg(
        latest_event((t == "phone_change") & F.col("phone").isNotNull(), "phone").alias("_phone"),
        latest_event((t == "email_change") & F.col("email").isNotNull(), "email").alias("_email"),
        latest_event((t == "address_change") & F.col("street").isNotNull(), "street", "city", "state").alias("_addr"),
        F.count(F.lit(1)).alias("applied_events"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine per-batch partial aggregates: latest values win, counts add."""
    return partials.groupBy("customer_id").agg(
        F.max("_phone").alias("_phone"),
        F.max("_email").alias("_email"),
        F.max("_addr").alias("_addr"),
        F.sum("applied_events").alias("applied_events"),
    )


def stream_contact_changes(
    spark: SparkSession, events: DataFrame, target: str, checkpoint: str, system: str = "crm"
) -> None:
    """Run the stream of change deliveries until no input is left."""
    log_root, partial_root = f"{target}/events", f"{target}/partials"

    def apply(batch: DataFrame, batch_id: int) -> None:
        earliest = dedupe_events(batch).drop("deliveries")
        seen = read_if_exists(spark, log_root)
        if seen is not None:
            earlier = seen.filter(F.col("_batch") < batch_id).select("event_id")
            earliest = earliest.join(earlier, "event_id", "left_anti")
        earliest.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{log_root}/batch={batch_id}")
        new = spark.read.parquet(f"{log_root}/batch={batch_id}")
        used = (
            new.withColumn("event_type", F.lower(F.trim("event_type")))
            .withColumn("customer_id", norm("customer_id"))
            .filter((F.col("source_system") == system) & F.col("event_type").isin(*CONTACT_TYPES))
            .filter(F.col("customer_id").isNotNull())
        )
        contact_aggregates(used).write.mode("overwrite").parquet(f"{partial_root}/batch={batch_id}")

    query = (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def current_aggregates(spark: SparkSession, target: str) -> DataFrame:
    """Per customer, the merged aggregates of every batch so far."""
    return merge_partials(spark.read.parquet(f"{target}/partials").drop("batch"))


def apply_aggregates(state: DataFrame, changes: DataFrame, key: str = "crm_customer_id") -> DataFrame:
    """Contact state with the aggregated changes applied; unknown customers are ignored."""
    joined = state.join(changes, state[key] == changes["customer_id"], "left")
    has_addr = F.col("_addr").isNotNull()
    return joined.select(
        state[key].alias(key),
        F.coalesce(F.col("_phone.phone"), state["phone"]).alias("phone"),
        F.coalesce(F.col("_email.email"), state["email"]).alias("email"),
        F.when(has_addr, F.col("_addr.street")).otherwise(state["street"]).alias("street"),
        F.when(has_addr, F.col("_addr.city")).otherwise(state["city"]).alias("city"),
        F.when(has_addr, F.col("_addr.state")).otherwise(state["state"]).alias("state"),
        F.coalesce(F.col("applied_events"), F.lit(0)).cast("long").alias("applied_events"),
    )
