"""Event topics backed by Kafka or by files.

All topics return messages with the columns ``msg_offset``, ``msg_partition``, ``appended_at`` and ``value``.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from clickmill.functions.text import json_literal
from clickmill.plans.scratch import materialize_table
from clickmill.sources import schemas
from clickmill.sources.folders import Folder
from clickmill.sources.tables import empty_table, repartition_small_scan

EARLIEST = "earliest"
KAFKA_EARLIEST = -2
# By default, Spark reads each Kafka partition in a single task regardless of its size.
MESSAGES_PER_TASK = 1_000_000

OffsetSetting = str | int | Mapping[int, int] | Mapping[str, int]


@dataclass(frozen=True)
class StartOffsets:
    """The starting offset for each partition, taken from ``by_partition`` and falling back to ``default``."""

    default: int = 0
    by_partition: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, setting: "OffsetSetting | StartOffsets") -> "StartOffsets":
        """Parse ``earliest``, a single offset, or per-partition offsets (a mapping, or JSON like ``{"0": 17}``)."""
        if isinstance(setting, StartOffsets):
            return setting
        if setting == EARLIEST:
            return cls()
        try:
            value = json.loads(setting) if isinstance(setting, str) else setting
            if isinstance(value, Mapping):
                return cls(
                    by_partition={
                        _require_non_negative_int(
                            int(partition)
                        ): _require_non_negative_int(offset)
                        for partition, offset in value.items()
                    }
                )
            return cls(default=_require_non_negative_int(value))
        except (TypeError, ValueError):
            raise ValueError(
                f"the start offset must be '{EARLIEST}', a number or a number per partition, not {setting!r}"
            ) from None

    def keep(self, messages: DataFrame) -> DataFrame:
        """Filter to messages at or after their partition's starting offset."""
        offset = col("msg_offset")
        partition = col("msg_partition")
        if not self.by_partition:
            return messages.filter(offset >= self.default) if self.default else messages
        # The first predicate is implied by the second, but it can be pushed down to the file scan to skip data.
        return messages.filter(
            (
                (offset >= min(self.by_partition.values()))
                | ~partition.isin(list(self.by_partition))
            )
            & (
                offset
                >= coalesce(_offset_of_partition(self.by_partition), lit(self.default))
            )
        )


def _offset_of_partition(offsets: Mapping[int, int]) -> Column:
    offset_map = json_literal(dict(offsets), "map<string, bigint>")
    return try_element_at(offset_map, col("msg_partition").cast("string"))


def _require_non_negative_int(value: object) -> int:
    if type(value) is not int or value < 0:
        raise ValueError(value)
    return value


def materialize_messages(messages: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``messages`` and return them with the next offset for each partition present.

    A live topic can grow between Spark actions; materializing ensures every action sees the same messages.
    """
    materialized = materialize_table(messages)
    max_offsets = (
        materialized.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
    )
    return materialized, {
        str(partition): max_offset + 1 for partition, max_offset in max_offsets
    }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Seeking requires an offset for every partition, so set ``partitions`` to the partition count.
    Without it, reading from an offset raises ``ValueError``, since it would fetch the whole topic.
    """

    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, start: StartOffsets) -> dict[str, str]:
        starting_offsets = EARLIEST
        if start != StartOffsets():
            if not self.partitions:
                raise ValueError(
                    f"to read {self.name} from an offset, say how many partitions it has"
                )
            offsets = {
                p: start.by_partition.get(p, start.default) or KAFKA_EARLIEST
                for p in range(self.partitions)
            }
            starting_offsets = json.dumps({self.name: offsets})
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return {
            **source_options,
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(
        self, spark: SparkSession, offsets: OffsetSetting | StartOffsets = EARLIEST
    ) -> DataFrame:
        """Batch-read messages from ``offsets`` up to the topic's latest offsets."""
        start = StartOffsets.parse(offsets)
        return start.keep(
            kafka_messages(
                spark.read.format("kafka").options(**self.read_options(start)).load()
            )
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offsets, or resume from the query's checkpoint."""
        return kafka_messages(
            spark.readStream.format("kafka")
            .options(**self.read_options(StartOffsets()))
            .load()
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish the ``value`` column without a key. Delivery is at-least-once: a retried batch is sent again."""
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()


def kafka_messages(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        col("timestamp").alias("appended_at"),
        "value",
    )


@dataclass(frozen=True)
class StoredTopic:
    """A topic backed by Parquet files. New files may be added over time."""

    path: str

    def read(
        self, spark: SparkSession, offsets: OffsetSetting | StartOffsets = EARLIEST
    ) -> DataFrame:
        """Batch-read messages starting at ``offsets``."""
        start = StartOffsets.parse(offsets)
        messages = spark.read.schema(schemas.SHOP_TOPIC).parquet(
            self.path, recursiveFileLookup=True
        )
        return repartition_small_scan(start.keep(messages), self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, picking up new files as they arrive."""
        return spark.readStream.schema(schemas.SHOP_TOPIC).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class MessageFolder:
    """An idempotent JSON Lines sink. Each batch has its own directory, which is overwritten on retry."""

    path: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        messages.select("value").write.mode("overwrite").text(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all published messages using ``schema``, with the batch ID in a ``batch`` column."""
        schema = f"{schema}, batch bigint"
        if not Folder(spark, self.path).exists():
            return empty_table(spark, schema)
        return spark.read.schema(schema).json(self.path)


Topic = KafkaTopic | StoredTopic
MessageSink = KafkaTopic | MessageFolder
