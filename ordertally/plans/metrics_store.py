"""One lasting store that the batch and the live jobs write and the metrics are served from.

Batch runs publish view versions to it; the running speed layer adds the
increments of its live counters with every micro-batch. Whoever asks for a metric
needs nothing but the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.operators import serving
from ordertally.operators.requests import answer_requests_at, validate_requests
from ordertally.plans.topic import topic_source
from ordertally.plans.views import recompute_into, seeded_store
from ordertally.schema import (
    DEFAULT_ITEM_LIMIT,
    METRIC_ORDERS_PER_HOUR,
    METRIC_REQUESTS,
    METRIC_REVENUE,
    METRIC_TOP_ITEMS,
    SERVED_METRICS,
    SPEED_COUNTERS,
)
from ordertally.sources.store import TableStore
from ordertally.sources.tables import read_table
from ordertally.sources.topic import EARLIEST, TopicSource, read_topic_stream
from ordertally.sources.view_runs import read_views
from ordertally.streaming import expiring
from ordertally.streaming.sinks import write_batch
from ordertally.streaming.speed import AVAILABLE_NOW, Trigger


ARRIVALS = "speed_arrivals"


def start_live_counters(
    store: TableStore, topic: TopicSource, trigger: Trigger = AVAILABLE_NOW, start=EARLIEST, compact_every: int = 60
) -> StreamingQuery:
    """Keep the store's live counters current from the topic.

    Each micro-batch is served as soon as it is written. The job keeps its
    checkpoint in the store, so that a restart goes on where it stopped, and folds
    what is final every ``compact_every`` micro-batches.
    """
    checkpoint = store.table_dir("speed_checkpoint")
    records = read_topic_stream(store.spark, topic, start, checkpoint)
    return expiring.start_expiring_counters(
        records, store.table_dir(ARRIVALS), checkpoint, trigger, compact_every=compact_every, partitions=topic.partitions
    )


def live_counters(store: TableStore) -> DataFrame:
    """The store's live counters after the last micro-batch, in the form of the counter table."""
    counters = expiring.read_expiring_counters(store.spark, store.table_dir(ARRIVALS))
    return counters.withColumn("batch_id", F.lit(0).cast("long")).select(*SPEED_COUNTERS.fieldNames())


def refresh_store(store: TableStore, lines: DataFrame, topic: TopicSource) -> None:
    """Publish and compact the archive's views, then bring the live counters up to the topic's end."""
    recompute_into(store, lines)
    start_live_counters(store, topic).awaitTermination()
    expiring.compact_expiring_counters(store.spark, store.table_dir(ARRIVALS), topic.partitions)


def answer_from_store(store: TableStore, requests: DataFrame, metric: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Answer metric requests from the store alone, each as of its ``requested_at``.

    Requests are answered as they arrive: their moments must not lie before the
    last compaction of the live counters, which keeps no history. If all requests
    are for one ``metric`` or ``day``, only its rows are read.
    """
    tables = read_views(store)
    tables.append(expiring.read_arrivals(store.spark, store.table_dir(ARRIVALS)))
    if day is not None:
        tables = [table.where(F.col("day") == F.lit(day)) for table in tables]
    return answer_requests_at(requests, *tables, metrics=SERVED_METRICS if metric is None else (metric,))


def start_answering(store: TableStore, requests: DataFrame, answers: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Answer a stream of metric requests (the columns of ``metric_requests``) into the batch folders of ``answers``."""

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # each metric looks at the requests anew
        write_batch(answer_from_store(store, batch), answers, batch_id)
        batch.unpersist()

    return trigger.apply(requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(answer)).start()


def serve_request(
    spark: SparkSession, store_dir: str, metric: str, day: str, item_limit: int | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Answer one metric request, now or as of ``at``: (status, position, label, value) in the order of position.

    ``metric``, ``day`` and ``item_limit`` are taken as a client sends them; a request
    that can't be answered gives one row with the reason as its status.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    request = spark.createDataFrame([(0, at, metric, day, item_limit)], METRIC_REQUESTS)
    checked = validate_requests(request).first()
    return answer_from_store(TableStore(spark, store_dir), request, metric, checked.day_value).drop("request_id").orderBy("position")


def served_metrics(store: TableStore, limit: int = DEFAULT_ITEM_LIMIT) -> DataFrame:
    """All three metrics of every day in the store, as (metric, day, label, value)."""
    revenue, items, hours = read_views(store)
    counters = live_counters(store)

    def rows(metric: str, served: DataFrame, label: str, value: str) -> DataFrame:
        return served.select(F.lit(metric).alias("metric"), "day", F.col(label).alias("label"), F.col(value).cast("double").alias("value"))

    return (
        rows(METRIC_REVENUE, serving.revenue_by_category_all_days(revenue, counters), "category", "revenue")
        .unionByName(rows(METRIC_TOP_ITEMS, serving.top_items_every_day(items, counters, limit), "item_id", "quantity"))
        .unionByName(rows(METRIC_ORDERS_PER_HOUR, serving.orders_per_hour_all_days(hours, counters), "label", "orders"))
    )


def refresh_and_serve_metrics(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Refresh the store from archive and topic, then serve every day's metrics from it alone.

    ``store_dir`` names the store that runs share; without it, a new store
    begins with the stored views of the data folder.
    """
    store = seeded_store(spark, root, store_dir=store_dir)
    refresh_store(store, read_table(spark, root, "archive_lines", missing_ok=True), topic_source(root))
    return served_metrics(store)
