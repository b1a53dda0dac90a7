"""Exact metric totals over all data, from the archive and the topic together.

The archive and the live counters overlap, so adding the layers counts some
orders twice. The archiver's commits tell where to cut instead: committed files
hold every message up to the last offset committed for its partition, and the
topic gives the messages after it. Files that were never committed are left
out, as their messages were read again. Resent messages count as often as they
were sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_messages, decode_text
from ordertally.functions.sums import exact_sum
from ordertally.operators.counters import counter_deltas, running_totals
from ordertally.plans.topic import topic_source
from ordertally.sources.archive import committed_lines, read_archive_folder
from ordertally.sources.tables import read_table
from ordertally.sources.topic import TopicSource, read_topic
from ordertally.streaming.archiver import read_commits


def archived_orders(archive: DataFrame, files: DataFrame, others: bool = False) -> DataFrame:
    """Valid orders in the committed ``files`` (dt, hour, file) of the archive."""
    decoded = decode_text(committed_lines(archive, files).select("line"), "line", [], others)
    return decoded.where("reason is null").drop("reason")


def waiting_orders(topic: DataFrame, commits: DataFrame, others: bool = False) -> DataFrame:
    """Valid orders of the topic that no committed file holds."""
    # One row for each partition of the topic.
    through = commits.groupBy("partition").agg(F.max("last_offset").alias("_through"))
    rest = topic.join(F.broadcast(through), "partition", "left").where("_through is null or offset > _through")
    return decode_messages(rest, (), others).where("reason is null").drop("reason", "value_text")


def exact_orders(archive: DataFrame, commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Valid orders of both sources, each message taken from exactly one of them; ``archived`` tells from which."""
    archived = archived_orders(archive, commits).withColumn("archived", F.lit(True))
    return archived.unionByName(waiting_orders(topic, commits).withColumn("archived", F.lit(False)))


def totals_by_layer(orders: DataFrame) -> DataFrame:
    """Totals of :func:`exact_orders` per (metric, day, key): what committed files hold, and what still waits in the topic."""
    deltas = counter_deltas(orders, keep=("archived",))

    def part(archived: bool):
        return F.coalesce(exact_sum(F.when(F.col("archived") == archived, F.col("delta"))).cast("double"), F.lit(0.0))

    return deltas.groupBy("metric", "day", "key").agg(part(True).alias("archived"), part(False).alias("waiting"))


def merge_archive_and_topic(spark: SparkSession, archive_path: str, topic: TopicSource) -> DataFrame:
    """Exact totals of both layers from an archive written by the archiver, its commit log and the topic."""
    lines = read_archive_folder(spark, archive_path)
    return totals_by_layer(exact_orders(lines, read_commits(spark, archive_path), read_topic(spark, topic)))


def exact_layer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Exact (metric, day, key, value) totals over archive and topic, no order counted twice."""
    archive = read_table(spark, root, "archive_lines", missing_ok=True)
    commits = read_table(spark, root, "archive_commits")
    orders = exact_orders(archive, commits, read_topic(spark, topic_source(root)))
    return running_totals(counter_deltas(orders, keep=()))
