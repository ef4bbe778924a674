"""Product lookups as a stream: answers from the cache or the catalog.

A request of a known SKU is answered from the catalog and fills the cache;
requests before that entry expires are hits. Requests can arrive in any order,
and a late one can change the answers after it. So every micro-batch is appended
to a request log, and the history of each SKU it touches is answered anew with
the batch form of the loop. A request's current answer is the one of the newest
micro-batch that has it. Each micro-batch overwrites only its own partition, so a
replay after a failure leaves one copy.

Each answer from the catalog also publishes one cache message to a queue table. What is
published stays: a late request may later turn an answer into a hit, but the catalog
was asked, and its product did go to the cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.cache import (
    CACHE_LIFETIME_MICROS,
    PRODUCT_FIELDS,
    closed_loop_read_through,
    product_message_body,
)
from mercato.session import checkpointed

REQUEST_SCHEMA = "request_id long, requested_at timestamp, sku string, batch_id int"
MESSAGE_SCHEMA = "message_id string, inserted_at timestamp, body string, batch_id int"
ANSWER_SCHEMA = (
    "request_id long, sku string, requested_at timestamp, source string, "
    "name string, price decimal(20,2), description string, upc string, batch_id int"
)


def _write_partition(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def answer_batch(
    batch: DataFrame, batch_id: int, catalog: DataFrame, log: str, answers: str, messages: str, lifetime_us: int
) -> None:
    """Log a micro-batch of requests, answer the SKUs it touches anew and publish new messages."""
    spark = batch.sparkSession
    _write_partition(batch.select("request_id", "requested_at", "sku"), batch_id, log)
    logged = spark.read.schema(REQUEST_SCHEMA).parquet(log)
    touched = logged.where(F.col("batch_id") == batch_id).select(F.col("sku").alias("_sku"))
    # Both joins merge: SKUs and messages grow with the requests, too many to broadcast.
    history = logged.where(F.col("batch_id") <= batch_id).join(
        touched.distinct().hint("merge"), F.col("sku").eqNullSafe(F.col("_sku")), "left_semi"
    )
    requests = history.drop("batch_id").dropDuplicates(["request_id"])
    _write_partition(closed_loop_read_through(requests, catalog, lifetime_us), batch_id, answers)
    answered = spark.read.schema(ANSWER_SCHEMA).parquet(answers).where(F.col("batch_id") == batch_id)
    earlier = spark.read.schema(MESSAGE_SCHEMA).parquet(messages).where(F.col("batch_id") < batch_id)
    new = catalog_messages(answered).join(earlier.select("message_id").hint("merge"), "message_id", "left_anti")
    # Written aside first: the queue is read and written by the same job.
    _write_partition(checkpointed(new), batch_id, messages)


def current_answers(spark: SparkSession, answers: str) -> DataFrame:
    """The current answer of every request ever logged."""
    rows = spark.read.schema(ANSWER_SCHEMA).parquet(answers)
    columns = ["sku", "requested_at", "source", *PRODUCT_FIELDS]
    newest = rows.groupBy("request_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("a"))
    return newest.select("request_id", "a.*")


def catalog_messages(answers: DataFrame) -> DataFrame:
    """A cache queue message for every answer from the catalog."""
    return answers.where(F.col("source") == "catalog").select(
        F.concat(F.lit("lookup-"), F.col("request_id").cast("string")).alias("message_id"),
        F.col("requested_at").alias("inserted_at"),
        product_message_body().alias("body"),
    )


def start_product_lookups(
    requests: DataFrame,
    catalog: DataFrame,
    log: str,
    answers: str,
    messages: str,
    checkpoint: str,
    lifetime_us: int = CACHE_LIFETIME_MICROS,
    available_now: bool = True,
):
    """Start the lookup stream over ``(request_id, requested_at, sku)`` requests."""
    for schema, path in ((ANSWER_SCHEMA, answers), (MESSAGE_SCHEMA, messages)):
        empty = requests.sparkSession.createDataFrame([], schema)
        empty.write.mode("append").partitionBy("batch_id").parquet(path)
    writer = requests.writeStream.foreachBatch(
        lambda df, i: answer_batch(df, i, catalog, log, answers, messages, lifetime_us)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
