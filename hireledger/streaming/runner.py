"""Run a job's streaming queries with checkpoints, so that it can stop at any point and resume.

On restart, Spark replays the unfinished micro-batch with the same rows and batch id. All writes are keyed
by that id and are idempotent: a replay is either skipped or overwrites its own partial output.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hireledger.session import with_defaults
from hireledger.sources.feeds import Feed
from hireledger.storage.batches import BatchTable
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.scratch import scratch_scope
from hireledger.storage.warehouse import Warehouse

# State grows with the data, so keep it on disk rather than on the heap unless the session overrides these settings.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[str, DataFrame], None]


class Sink(NamedTuple):
    """A streaming DataFrame and its micro-batch writer. Aggregations emit only the updated rows."""

    rows: DataFrame
    write: BatchWriter


def aggregate_sink(
    aggregated_df: DataFrame, table: BatchTable | KeyedTable, write: BatchWriter
) -> Sink:
    """Create a sink for a stateful stream whose batches `write` stores in `table`.

    State advances only when a batch is computed, so a replayed batch that is already in the table is still
    computed, but written to the noop sink.
    """

    def write_or_discard(batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in table.batches:
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_id, batch_df)

    return Sink(aggregated_df, write_or_discard)


def dead_letter_sink(
    warehouse: Warehouse, job: str, feed: Feed, rejected_df: DataFrame
) -> Sink:
    return Sink(
        rejected_df,
        lambda batch_id, batch_df: warehouse.quarantine(job, feed, batch_id, batch_df),
    )


def run_streams(
    warehouse: Warehouse, job: str, interval: str | None, **sinks: Sink
) -> None:
    """Process all available data and return, or keep running if given a trigger interval such as '1 minute'.

    If one query fails, the others are stopped and its error is raised.
    """
    with ExitStack() as stack:
        active_queries = []
        with with_defaults(warehouse.spark, _STATE_STORE_DEFAULTS):
            for name, sink in sinks.items():
                active_queries.append(
                    _start_query(
                        sink, warehouse.path(f"checkpoints/{job}/{name}"), interval
                    )
                )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _start_query(
    sink: Sink, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            sink.write(f"batch-{batch_id}", batch_df)

    writer = sink.rows.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write_batch).start()
