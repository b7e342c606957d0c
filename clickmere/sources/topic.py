"""Streaming source for the event topic, backed by Kafka or a Parquet archive of its messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmere.session import get_setting
from clickmere.sources.inputs import stream_input

BATCH_MESSAGES_PER_CORE = 10_000_000

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def stream_topic(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream all messages from the earliest offset, using the ``topic_messages`` schema.

    Reads from Kafka if ``topic.servers`` is set, and from the archive otherwise.
    """
    if get_setting(spark, "topic.servers"):
        return from_kafka(
            spark.readStream.format("kafka").options(**kafka_options(spark)).load()
        )
    return stream_input(spark, archive_dir, "topic_messages")


def kafka_options(spark: SparkSession) -> dict[str, str]:
    """Build Kafka source options from the ``topic.*`` settings; a username enables SASL over TLS.

    Micro-batch size is capped, and a hot topic partition is split across several tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    max_messages = (
        get_setting(spark, "topic.max_messages") or num_cores * BATCH_MESSAGES_PER_CORE
    )
    options = {
        "kafka.bootstrap.servers": get_setting(spark, "topic.servers", required=True),
        "subscribe": get_setting(spark, "topic.name", required=True),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_messages),
        "minPartitions": str(num_cores),
    }
    if username := get_setting(spark, "topic.username"):
        password = get_setting(spark, "topic.password", required=True)
        login_module = get_setting(spark, "topic.login_module") or _PLAIN_LOGIN_MODULE
        options["kafka.security.protocol"] = "SASL_SSL"
        options["kafka.sasl.mechanism"] = "PLAIN"
        options["kafka.sasl.jaas.config"] = (
            f"{login_module} required username={_quote_jaas_value(username)} password={_quote_jaas_value(password)};"
        )
    return options


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``topic_messages`` schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
        col("timestamp").alias("broker_ts"),
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
