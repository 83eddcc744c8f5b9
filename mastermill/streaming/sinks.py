"""Exactly-once streaming sinks that write to a table store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mastermill.operators.groups import get_latest_per_key
from mastermill.session import JOB_SETTINGS, default_settings, get_shuffle_partitions
from mastermill.sources.store import Commit, Snapshot, TableStore

MAX_UPDATE_BATCHES = 16

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def start_transactional_sink(
    stream_df: DataFrame,
    store: TableStore,
    job: str,
    write_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch with ``write_batch`` in a single commit.

    The batch id is recorded in the same commit, so a batch that Spark replays after a crash is not
    applied twice. The checkpoint is kept in the store, under the ``job`` name. The query stops
    once it has caught up, unless a trigger ``interval`` such as ``"1 minute"`` is given.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit(job) as commit:
            last_batch_id = commit.progress.get(job, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {job} is older than the tables it wrote"
                )
            if batch_id > last_batch_id:
                write_batch(commit, batch_df)
                commit.progress[job] = batch_id
            else:
                # Stateful operators save their state only when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoints/{job}")
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, _get_stream_settings(store)):
        return writer.start()


def ensure_table(store: TableStore, table: str, schema: StructType) -> None:
    """Create a stream's output table if missing, so it can be read before the first batch."""
    with store.commit("ensure_table") as commit:
        commit.ensure(table, schema)


def start_append_sink(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that appends each micro-batch of ``stream_df`` to ``table`` exactly once."""
    ensure_table(store, table, stream_df.schema)
    return start_transactional_sink(
        stream_df,
        store,
        table,
        lambda commit, df: commit.append(table, df),
        interval,
        output_mode,
    )


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table for a streaming aggregation. Each batch writes only the changed keys.

    Changed rows are appended. The ``counter`` column increases with every update to a key, so it
    identifies the latest row. Compaction removes superseded rows every few batches.
    """

    name: str
    key: tuple[str, ...]
    counter: str

    def start(
        self, aggregated_df: DataFrame, store: TableStore, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the results of a streaming aggregation on the table's key."""
        ensure_table(store, self.name, aggregated_df.schema)
        return start_transactional_sink(
            aggregated_df, store, self.name, self._update, interval, "update"
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the latest row for each key."""
        df = snapshot.read(self.name)
        value_exprs = {
            column: column for column in df.columns if column not in self.key
        }
        return get_latest_per_key(df, self.key, self.counter, value_exprs)

    def _update(self, commit: Commit, updates_df: DataFrame) -> None:
        commit.append(self.name, updates_df)
        if len(commit.folders(self.name)) >= MAX_UPDATE_BATCHES:
            commit.replace(self.name, self.read(commit))


def _get_stream_settings(store: TableStore) -> dict[str, str]:
    settings = {}
    if (
        store.spark.conf.get(f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass", None)
        is None
    ):
        # Late data is never dropped, so state is never evicted and must be stored on disk.
        settings["stateStore.providerClass"] = (
            f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
        )
        settings["stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
        settings["join.stateFormatVersion"] = "3"
    if store.root.startswith("file:"):
        # On mounted folders, the default checkpoint manager spawns several processes per rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["checkpointFileManagerClass"] = manager_class
    return {
        **JOB_SETTINGS,
        **{
            f"{_STREAMING_CONF_PREFIX}.{name}": value
            for name, value in settings.items()
        },
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(store.spark)),
    }
