"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.scratch import Scratch, scratch_scope
from bursar.sources.warehouse import Run, Warehouse

# State is never evicted, so it needs a disk-backed store and changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    store: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[Run, DataFrame], None],
    every: str | None = None,
    copy_first_batch: bool = True,
) -> None:
    """Call `batch_handler` on each micro-batch of new or updated rows until caught up, or indefinitely with `every`.

    `batch_handler` receives the run to write to. Its writes are committed atomically with the batch id,
    so a batch replayed after a restart is either skipped or resumed. The stream's checkpoint is stored
    in the warehouse. If `copy_first_batch` is False, a new stream's initial backlog is read directly
    from the source instead of being materialized, which is only safe for stateless streams.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materializing the batch runs the stream's stateful operators exactly once, even if the batch is skipped.
            input_df = (
                Scratch(store.spark).save("batch", batch_df)
                if batch_id > 0 or copy_first_batch
                else batch_df
            )
            store.refresh()
            if store.last_step(name) != str(batch_id):
                with store.run(name, str(batch_id)) as run:
                    batch_handler(run, input_df)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder.path(f"_checkpoints/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with _use_state_store_defaults(store.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
