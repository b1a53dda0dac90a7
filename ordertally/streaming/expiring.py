"""Expiring live counters: a counter ends ``ttl`` seconds after its first write.

Later writes add to a life without extending it; the first write at or after
the end starts a new life from zero. Lives depend on the order of arrival, and
topic partitions may be read far apart. So each micro-batch only sums its
increments per counter and arrival second and stores the sums by batch id;
whoever reads the counters folds the seconds in order. The result depends
neither on where micro-batches end nor on which partition lags, and a batch
that runs again replaces its own rows.

Seconds that every partition of the topic has passed can't change any more.
Compaction folds them into one row per counter, its last life, so the stored rows
are bounded by the counters and the seconds since the slowest partition. It may
run at any time, and the stream can run it itself every few micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.clock import whole_seconds
from ordertally.functions.sums import long_sum
from ordertally.operators.counters import counter_deltas, expiring_lives
from ordertally.schema import COUNTER_TTL_SECONDS, TOPIC_PARTITIONS
from ordertally.streaming.sinks import merge_batches, read_batches, write_batch
from ordertally.streaming.speed import AVAILABLE_NOW, Trigger, valid_orders

#: Increments of one arrival second by topic partition; with ``life_end``, a life that began at ``arrival_s``.
ARRIVALS = "metric string, day date, key string, partition int, arrival_s long, delta long, life_end long"


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("metric", "day", "key", "partition", "arrival_s", "life_end").agg(long_sum("delta").alias("delta"))


def start_expiring_counters(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    compact_every: int = 0,
    partitions: int = TOPIC_PARTITIONS,
) -> StreamingQuery:
    """Store the increments of a topic stream, summed per counter and arrival second.

    With ``compact_every``, every so many micro-batches the job compacts what it
    has stored; ``partitions`` is the number of partitions of the topic.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(_sums(batch.withColumn("life_end", F.lit(None).cast("long"))), table_path, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_expiring_counters(batch.sparkSession, table_path, partitions)

    orders = valid_orders(records).withColumn("arrival_s", whole_seconds(F.col("timestamp")))
    deltas = counter_deltas(orders, keep=("partition", "arrival_s"))
    return trigger.apply(deltas.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)).start()


def compact_expiring_counters(
    spark: SparkSession, table_path: str, partitions: int = TOPIC_PARTITIONS, ttl_seconds: int = COUNTER_TTL_SECONDS
) -> None:
    """Merge the stored increments of earlier micro-batches and fold those that are final; no counter changes.

    Nothing is folded before all ``partitions`` of the topic have been seen.
    """

    def merge(rows: DataFrame) -> DataFrame:
        reached = rows.where("partition is not null").groupBy("partition").agg(F.max("arrival_s").alias("s"))
        seen = reached.agg(F.count("*").alias("partitions"), F.min("s").alias("s")).first()
        if seen.partitions < partitions:
            return _sums(rows)
        final = F.col("life_end").isNotNull() | (F.col("arrival_s") < seen.s)
        lives = expiring_lives(rows.where(final), "arrival_s", ttl_seconds).select(
            "metric",
            "day",
            "key",
            F.lit(None).cast("int").alias("partition"),
            F.col("life_start").alias("arrival_s"),
            F.unix_seconds("expires_at").alias("life_end"),
            F.col("value").alias("delta"),
        )
        return _sums(rows.where(~final)).unionByName(lives)

    merge_batches(spark, table_path, _arrivals(spark), merge)


def _arrivals(spark: SparkSession):
    return spark.createDataFrame([], ARRIVALS).schema


def read_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored increments and folded lives, as :func:`expiring_lives` takes them."""
    return read_batches(spark, table_path, _arrivals(spark))


def read_expiring_counters(spark: SparkSession, table_path: str, ttl_seconds: int = COUNTER_TTL_SECONDS) -> DataFrame:
    """The last life of every stored counter: metric, day, key, value, expires_at."""
    lives = expiring_lives(read_arrivals(spark, table_path), "arrival_s", ttl_seconds)
    return lives.select("metric", "day", "key", "value", "expires_at")
