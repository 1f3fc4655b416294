"""Replicate the ledger store to an analytics store incrementally.

The store's log is read as a file stream: each micro-batch holds the entries
made since the last sync, and ``foreachBatch`` copies exactly the versions they
commit. The replica is a ledger store of its own, so its readers see a sync
either whole or not at all. A replayed micro-batch writes the same run again
and commits nothing twice; the checkpoint remembers which entries were copied,
so a later run copies only new versions. Run it with ``available_now`` daily or
on request; it stops when caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.stores import LedgerStore


def _copy(store: LedgerStore, replica: LedgerStore):
    def run(batch_df: DataFrame, batch_id: int) -> None:
        versions = store.commits(batch_df)
        name = f"sync-{batch_id}"
        replica.write_versions(store.rows_of(versions), name)
        replica.commit(versions, name)

    return run


def start_sync(spark: SparkSession, store: LedgerStore, replica: str, checkpoint: str, available_now: bool = True):
    """Start the sync stream into ``replica``; with ``available_now`` it stops once caught up."""
    copy = _copy(store.create(), LedgerStore(spark, replica).create())
    writer = spark.readStream.text(store.log_path).writeStream.foreachBatch(copy).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 day")
    return writer.start()


def sync_once(spark: SparkSession, store: LedgerStore, replica: str, checkpoint: str) -> None:
    """Copy every version committed since the last sync, then return."""
    q = start_sync(spark, store, replica, checkpoint, available_now=True)
    q.awaitTermination()


def read_replica(spark: SparkSession, replica: str) -> DataFrame:
    """The replica with the ten ledger columns (``version`` as int), as of the last finished sync."""
    return LedgerStore(spark, replica).create().read()
