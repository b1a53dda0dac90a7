"""Streaming jobs equal their batch counterparts for any micro-batch split and across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertally.operators.counters import counter_deltas, expiring_lives, running_totals
from ordertally.plans import live, topic
from ordertally.functions.clock import whole_seconds
from ordertally.sources.topic import TopicSource, read_topic_stream
from ordertally.streaming import speed


def _split_topic(src_dir: str, parts: int) -> str:
    """Copy the topic into ``parts`` files in arrival order, as a folder a file stream can replay."""
    root = tempfile.mkdtemp(prefix="topic-split-")
    folder = os.path.join(root, "order_messages.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(src_dir, "order_messages.parquet")).sort_by("timestamp")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return root


@pytest.fixture(scope="module")
def split_root(sf001):
    return _split_topic(sf001, 6)


def _batch_counters(spark, root):
    return running_totals(counter_deltas(topic.valid_messages(spark, root), keep=()))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counters_any_split(spark, split_root):
    streamed = live.speed_layer_counters(spark, split_root, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(_batch_counters(spark, split_root))


def test_counters_resume_after_restart(spark, sf001, tmp_path):
    full = _split_topic(sf001, 4)
    partial_root = tempfile.mkdtemp(prefix="topic-partial-")
    folder = os.path.join(partial_root, "order_messages.parquet")
    os.makedirs(folder)
    files = sorted(os.listdir(os.path.join(full, "order_messages.parquet")))
    table_path, checkpoint = str(tmp_path / "counters"), str(tmp_path / "checkpoint")
    source = TopicSource(path=folder)
    for i, name in enumerate(files):
        os.link(os.path.join(full, "order_messages.parquet", name), os.path.join(folder, name))
        if i in (1, len(files) - 1):
            query = speed.start_speed_counters(read_topic_stream(spark, source), table_path, checkpoint)
            query.awaitTermination()
    assert _rows(speed.current_totals(spark, table_path)) == _rows(_batch_counters(spark, full))


def test_expiring_stream_equals_batch_replay(spark, split_root):
    streamed = live.speed_layer_expiring_counters(spark, split_root, max_files_per_trigger=2)
    orders = topic.valid_messages(spark, split_root, keep=("timestamp",))
    deltas = counter_deltas(orders.withColumn("arrival_s", whole_seconds(F.col("timestamp"))), keep=("arrival_s",))
    replay = expiring_lives(deltas).select("metric", "day", "key", "value", "expires_at")
    assert _rows(streamed) == _rows(replay)


def test_validation_splits_every_message_once(spark, split_root):
    orders = live.order_stream_validation(spark, split_root, max_files_per_trigger=2)
    assert _rows(orders) == _rows(topic.decode_order_messages(spark, split_root))


def test_archiver_keeps_every_message(spark, split_root):
    archived = live.archive_order_stream(spark, split_root, max_files_per_trigger=3)
    expected = topic.read_order_stream(spark, split_root).select(
        "timestamp", F.make_valid_utf8(F.col("value").cast("string")).alias("line")
    )
    folders = topic.ingest_partition(spark, split_root)
    assert archived.count() == expected.count()
    got = _rows(archived.groupBy("dt", "hour").count())
    want = _rows(folders.groupBy("dt", "hour").count())
    assert got == want
    assert _rows(archived.select("line")) == _rows(expected.select("line"))
