"""Log-topic source and sink for behaviour messages.

The Kafka connector is a separate Spark package; these functions only build
the reader and writer, so they fail at start-up with Spark's own message when
the package is not on the class path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TOPIC = "behavior-events"
BEHAVIOR_MESSAGE_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def message_value(fields: list[str] = BEHAVIOR_MESSAGE_FIELDS) -> Column:
    """Fields joined by commas: numbers in plain decimal, text as is, null as an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields])


def behavior_messages(behavior: DataFrame) -> DataFrame:
    """One message value per behaviour row, repeated rows included; seq is not published."""
    return behavior.select(message_value().alias("value"))


def read_kafka(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "earliest",
               group_id: str | None = None) -> DataFrame:
    """The topic as a stream of (partition, offset, published_at, value) rows, from the earliest offset."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(F.col("topic"), "partition", "offset", F.col("timestamp").alias("published_at"),
                                F.col("value").cast("string").alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publishes one unkeyed message per row (batch)."""
    messages.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()


def publish_stream(messages: DataFrame, servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC) -> StreamingQuery:
    """Publishes a stream of messages; the checkpoint records what was sent, so a restart resumes after it.

    The producer is idempotent, so retries within a run do not duplicate
    messages.
    """
    return messages.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).option("kafka.enable.idempotence", "true") \
        .option("checkpointLocation", checkpoint).start()
