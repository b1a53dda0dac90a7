"""The order topic as a batch or streaming source.

In production the topic is read with Spark's Kafka source. Offline, the
same records (partition, offset, timestamp, topic, key, value) are kept as
Parquet files, which the file source can replay as a stream; both paths
yield the same columns, so every downstream job is source-agnostic.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertally.schema import ORDER_TOPIC, TOPIC_PARTITIONS, TOPIC_RECORD
from ordertally.sources.store import TableStore

EARLIEST = "earliest"
LATEST = "latest"


@dataclass(frozen=True)
class TopicSource:
    """Where the order topic lives.

    ``path`` names Parquet files of topic records (a folder, a file or a
    glob). ``bootstrap_servers`` selects the Kafka source instead. ``partitions``
    is the topic's number of partitions.
    """

    path: str | None = None
    bootstrap_servers: str | None = None
    topic: str = ORDER_TOPIC
    partitions: int = TOPIC_PARTITIONS
    kafka_options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def file_glob(path: str) -> str:
    # The file stream source needs a folder or a glob; a single file path
    # becomes a glob that matches only that file.
    if path.endswith(".parquet") and not any(c in path for c in "*?["):
        return path[:-1] + "[t]"
    return path


def _start_filter(start) -> Column | None:
    """Predicate keeping records at or after their partition's starting offset."""
    if start in (None, EARLIEST):
        return None
    if isinstance(start, dict):
        cond = F.lit(True)
        for part, first in start.items():
            cond = cond & ((F.col("partition") != F.lit(int(part))) | (F.col("offset") >= F.lit(int(first))))
        return cond
    raise ValueError(f"unknown start {start!r}")


def starting_offsets(source: TopicSource, start) -> str:
    """``start`` as the broker takes it: a map names every partition, -2 standing for its earliest message."""
    if start is None:
        return EARLIEST
    if isinstance(start, dict):
        first = {str(p): int(start.get(p, -2)) for p in sorted({*range(source.partitions), *start})}
        return json.dumps({source.topic: first})
    if start in (EARLIEST, LATEST):
        return start
    raise ValueError(f"unknown start {start!r}")


def _kafka_reader(reader, source: TopicSource, start):
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", source.bootstrap_servers)
        .option("subscribe", source.topic)
        .option("startingOffsets", starting_offsets(source, start))
        # Lost data or broker errors stop the job; reaching the end of a partition does not.
        .option("failOnDataLoss", "true")
    )
    for k, v in source.kafka_options.items():
        r = r.option(k, v)
    return r


def _first_latest(spark: SparkSession, source: TopicSource, checkpoint: str) -> dict[int, int]:
    """The offsets after the newest messages at a stream's first start, kept beside its checkpoint."""
    store = TableStore(spark, f"{checkpoint.rstrip('/')}-start")
    if store.current_path("offsets") is None:
        present = spark.read.schema(TOPIC_RECORD).parquet(source.path)
        store.replace("offsets", present.groupBy("partition").agg((F.max("offset") + 1).alias("offset")))
    schema = TOPIC_RECORD["partition"], TOPIC_RECORD["offset"]
    return {r["partition"]: r["offset"] for r in store.read("offsets", StructType(list(schema))).collect()}


def read_topic(spark: SparkSession, source: TopicSource, start=EARLIEST) -> DataFrame:
    """The topic's records from ``start`` as a batch frame.

    ``start`` is ``earliest``, ``latest`` (no record already present) or a
    map from partition to first offset; unlisted partitions start at their
    earliest offset.
    """
    if source.is_kafka:
        # A batch can't start at the latest message; it has nothing to read there.
        reader = _kafka_reader(spark.read, source, EARLIEST if start == LATEST else start).option("endingOffsets", LATEST)
        df = reader.load().select(*TOPIC_RECORD.fieldNames())
        return df.where(F.lit(False)) if start == LATEST else df
    df = spark.read.schema(TOPIC_RECORD).parquet(source.path)
    if start == LATEST:
        return df.where(F.lit(False))
    cond = _start_filter(start)
    return df if cond is None else df.where(cond)


def read_topic_stream(
    spark: SparkSession,
    source: TopicSource,
    start=EARLIEST,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic's records from ``start`` as a streaming frame.

    A restarted query goes on from its checkpoint, also if it first started at
    ``latest``: no message that arrives while it is stopped is lost. For that,
    ``latest`` needs the query's ``checkpoint`` folder here too. With a map of
    offsets, partitions that it leaves out start at their earliest message.
    """
    if source.is_kafka:
        r = _kafka_reader(spark.readStream, source, start)
        if max_offsets_per_trigger:
            r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return r.load().select(*TOPIC_RECORD.fieldNames())
    r = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    df = r.parquet(file_glob(source.path))
    if start == LATEST:
        if checkpoint is None:
            raise ValueError("a stream that starts at latest needs its checkpoint folder")
        start = _first_latest(spark, source, checkpoint)
    cond = _start_filter(start)
    return df if cond is None else df.where(cond)


def publish_messages(messages: DataFrame, sink: TopicSource, checkpoint: str | None = None):
    """Write (key, value) messages to the topic: Kafka, or JSON-lines text files offline.

    Accepts a batch frame (written once) or a streaming frame (started with
    ``checkpoint``; the returned query keeps publishing as rows arrive).
    """
    if sink.is_kafka:
        body = messages.select("key", F.col("value").cast("binary").alias("value"))
        if messages.isStreaming:
            return (
                body.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", sink.bootstrap_servers)
                .option("topic", sink.topic)
                .option("checkpointLocation", checkpoint)
                .start()
            )
        body.write.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers).option(
            "topic", sink.topic
        ).save()
        return None
    text = messages.select(F.col("value").cast("string").alias("value"))
    if messages.isStreaming:
        return text.writeStream.format("text").option("checkpointLocation", checkpoint).start(sink.path)
    text.write.mode("append").text(sink.path)
    return None
