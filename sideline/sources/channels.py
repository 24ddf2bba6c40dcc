"""Channels for publishing and reading play messages: a Kafka topic, or a Parquet folder with the same schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.schemas import MESSAGES_SCHEMA, PLAY_KEY
from sideline.sources.files import exists, write_atomically, write_with_success_marker
from sideline.sources.tables import read_table_recursive, stream_table

KAFKA_SCHEME = "kafka://"
OFFSET_BITS = 48


@dataclass(frozen=True)
class MessageFolder:
    """A message channel backed by Parquet files. Each batch is published exactly once."""

    path: str

    def stream(
        self, spark: SparkSession, files_per_batch: int, messages_per_batch: int
    ) -> DataFrame:
        """Stream all existing and new messages. Batch size is limited by ``files_per_batch``."""
        return stream_table(spark, self.path, MESSAGES_SCHEMA, files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_table_recursive(spark, self.path, MESSAGES_SCHEMA)

    def arrange(self, plays: DataFrame) -> DataFrame:
        """Sort plays globally. The tie-breaker lets duplicates of one play span several partitions."""
        return (
            plays.withColumn("_tie", F.monotonically_increasing_id())
            .orderBy(*PLAY_KEY, "_tie")
            .drop("_tie")
        )

    def publish(self, messages: DataFrame) -> None:
        """Overwrite the folder with these messages, assigning IDs in write order."""
        write_with_success_marker(
            _with_timestamp(
                messages.withColumn("message_id", F.monotonically_increasing_id())
            ),
            self.path,
        )

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Atomically append a batch of distinct messages. Skip it if it exists, as readers may have consumed it."""
        batch_name = f"batch-{batch_id:010d}"
        if not exists(messages.sparkSession, f"{self.path}/{batch_name}"):
            write_atomically(
                _with_timestamp(messages.withColumn("message_id", F.xxhash64("value"))),
                self.path,
                batch_name,
            )


def _with_timestamp(messages: DataFrame) -> DataFrame:
    return messages.withColumn("timestamp", F.current_timestamp()).select(
        *MESSAGES_SCHEMA
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A message channel backed by a Kafka topic. Requires Spark's Kafka connector, whose writes are at-least-once."""

    servers: str
    topic: str

    def stream(
        self, spark: SparkSession, files_per_batch: int, messages_per_batch: int
    ) -> DataFrame:
        """Stream messages from the earliest retained offset. Batch size is limited by ``messages_per_batch``."""
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", messages_per_batch
        )
        return kafka_records_to_messages(reader.options(**self.read_options()).load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages."""
        return kafka_records_to_messages(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. Messages that expired unread are skipped rather than failing a live job."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }

    def arrange(self, plays: DataFrame) -> DataFrame:
        """Partition by game and sort, giving each game one producer. Kafka preserves key order only per producer."""
        return plays.repartition("game_id").sortWithinPartitions(*PLAY_KEY)

    def publish(self, messages: DataFrame) -> None:
        """Write the messages to the topic."""
        writer = messages.select("key", "value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()

    def publish_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write one batch of messages to the topic."""
        self.publish(messages)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving ``message_id`` from the partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col(
        "offset"
    )
    return records.withColumn("message_id", message_id).select(*MESSAGES_SCHEMA)


def resolve_channel(address: str) -> MessageFolder | KafkaTopic:
    """Return a Kafka topic for an address like ``kafka://host:9092,other:9092/topic``, otherwise a message folder."""
    if not address.startswith(KAFKA_SCHEME):
        return MessageFolder(address)
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, got {address!r}")
    return KafkaTopic(servers, topic)
