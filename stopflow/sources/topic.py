"""Publish/subscribe topics backed by a folder of Parquet files or by Kafka."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopflow.paths import SharedPath
from stopflow.schemas import MESSAGES_SCHEMA
from stopflow.workspace import observe_row_count

# Cap the micro-batch size when processing a backlog, which also limits the work lost in a crash.
BYTES_PER_MICRO_BATCH = 64 * 1024**3
MESSAGES_PER_MICRO_BATCH = 200_000_000

# Columns serialized as strings in the Kafka record headers.
_ENVELOPE_COLUMNS = ("message_id", "seq", "published_at")


class Topic(Protocol):
    def publish(self, messages_df: DataFrame) -> int:
        """Publish the messages and return their count once all are written."""

    def stream(self) -> DataFrame:
        """Return all messages as a streaming DataFrame, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic that needs no broker. Each `publish` call is atomic.

    Set `tasks_per_read` to repartition each batch when the topic has too few files to keep the cluster busy.
    """

    spark: SparkSession
    folder: str
    schema: StructType = field(default_factory=lambda: MESSAGES_SCHEMA)
    bytes_per_read: int = BYTES_PER_MICRO_BATCH
    tasks_per_read: int | None = None

    def publish(self, messages_df: DataFrame) -> int:
        observed_df, get_message_count = observe_row_count(
            messages_df.select(*self.schema.names)
        )
        with SharedPath(self.spark, self.folder).drafting(
            f"sent-{uuid.uuid4().hex}"
        ) as staging_path:
            observed_df.write.parquet(str(staging_path))
        return get_message_count()

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        # By default Spark ignores files more than a week older than the newest, which would skip restored files.
        reader = reader.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.bytes_per_read,
            maxFileAge="36500d",
        )
        # Use a glob so the path can also be a single file, or a folder that nothing has been published to yet.
        parent, slash, name = self.folder.rstrip("/").rpartition("/")
        return self._dealt(reader.parquet(f"{parent}{slash}{{{name}}}"))

    def read(self) -> DataFrame:
        return self._dealt(
            self.spark.read.schema(self.schema).parquet(
                self.folder, recursiveFileLookup=True
            )
        )

    def _dealt(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.repartition(self.tasks_per_read)
            if self.tasks_per_read
            else messages_df
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, and `options` must include `kafka.bootstrap.servers`."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    def publish(self, messages_df: DataFrame) -> int:
        observed_df, get_message_count = observe_row_count(to_kafka(messages_df))
        observed_df.write.format("kafka").options(**self.options).option(
            "topic", self.name
        ).save()
        return get_message_count()

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        reader = reader.options(
            startingOffsets="earliest",
            includeHeaders=True,
            maxOffsetsPerTrigger=MESSAGES_PER_MICRO_BATCH,
        )
        return from_kafka(
            reader.options(**self.options).option("subscribe", self.name).load()
        )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with the envelope columns as headers.

    Records have no key, so a high-volume vehicle doesn't cause partition skew.
    """
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _ENVELOPE_COLUMNS
    ]
    return messages_df.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the broker timestamp as `received_at`.

    Records without an envelope use their offset as `message_id` and their partition as `seq`.
    """

    def get_header(name: str) -> Column:
        value = F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ]
        return value.cast("string").try_cast(MESSAGES_SCHEMA[name].dataType)

    time_since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL '0.000001' SECOND")
    broker_timestamp = F.lit("1970-01-01").cast("timestamp_ntz") + time_since_epoch
    has_envelope = get_header("message_id").isNotNull()
    return records_df.select(
        F.coalesce(get_header("message_id"), "offset").alias("message_id"),
        F.when(has_envelope, get_header("seq"))
        .otherwise(F.col("partition").cast("bigint"))
        .alias("seq"),
        F.coalesce(get_header("published_at"), broker_timestamp).alias("published_at"),
        broker_timestamp.alias("received_at"),
        F.col("value").alias("payload"),
    )
