"""Streaming sources of event messages, in the schema that the event consumer expects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.columns import compute_once
from wardflow.sources.schemas import TABLE_SCHEMAS

# A Kafka message id packs the offset, topic index and partition into 63 bits.
_MAX_TOPICS = 2**6
_MAX_PARTITIONS = 2**14


def read_file_messages(
    spark: SparkSession, input_dir: str, file_format: str = "json"
) -> DataFrame:
    """Stream messages from files as they arrive in a directory.

    A JSON line that is not a valid message is emitted with a null id, the file name as topic and the raw
    line as body, so its text reaches the dead-letter table. ``received_at`` defaults to the file's
    modification time.
    """
    schema = TABLE_SCHEMAS["clinical_events"]
    if file_format != "json":
        return spark.readStream.load(input_dir, file_format, schema)
    lines = spark.readStream.text(input_dir).selectExpr(
        "value AS line",
        "_metadata.file_name",
        "_metadata.file_modification_time AS landed_at",
    )
    parsed_message = F.from_json(
        "line", f"{schema}, broken string", {"columnNameOfCorruptRecord": "broken"}
    )
    is_message = (
        "sent.broken IS NULL AND (sent.message_id IS NOT NULL OR sent.body IS NOT NULL)"
    )
    return compute_once(
        lines.filter("trim(line) != ''"), sent=parsed_message
    ).selectExpr(
        f"if({is_message}, sent.message_id, NULL) AS message_id",
        f"if({is_message}, sent.topic, file_name) AS topic",
        "coalesce(sent.received_at, landed_at) AS received_at",
        f"if({is_message}, sent.body, line) AS body",
        "sent.handler_fault",
    )


def with_message_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Fill null message ids with a negative hash of the batch id and row position to keep messages distinct."""
    position_hash = F.xxhash64(F.lit(batch_id), F.monotonically_increasing_id())
    return batch.withColumn(
        "message_id",
        F.coalesce("message_id", -1 - F.shiftrightunsigned(position_hash, 1)),
    )


def read_kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream messages from Kafka topics, starting at the earliest offsets. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return from_kafka_records(spark.readStream.load(format="kafka", **options), topics)


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages. Add new topics at the end of ``topics`` to keep message ids stable."""
    if len(topics) >= _MAX_TOPICS:
        raise ValueError(f"One consumer reads fewer than {_MAX_TOPICS} topics")
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic"))
    message_id = (
        F.col("offset") * _MAX_TOPICS + topic_index
    ) * _MAX_PARTITIONS + F.col("partition")
    return records.select(
        message_id.alias("message_id"),
        "topic",
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("body"),
        F.lit(None).cast("string").alias("handler_fault"),
    )
