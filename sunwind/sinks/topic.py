"""Publishing observations to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunwind.operators.messages import to_records

TOPIC_TABLE_SCHEMA = "key BINARY, value BINARY"


def publish(observations: DataFrame, servers: str, topic: str, shape: str = "flat") -> None:
    """Write one keyless record per observation to a Kafka topic (needs the Kafka connector)."""
    (
        to_records(observations, shape)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_table(records: DataFrame, path: str) -> None:
    """Append records (``key``, ``value``) to a Parquet table standing in for a topic."""
    records.select("key", "value").write.mode("append").parquet(path)


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_TABLE_SCHEMA).parquet(path)
