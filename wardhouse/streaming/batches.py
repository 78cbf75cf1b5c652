"""Shared streaming helpers for file ingestion, micro-batch processing and exactly-once counts."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardhouse.session import settings
from wardhouse.sources.scratch import scratch_scope
from wardhouse.sources.tables import SnapshotTable

# By default Spark ignores files a week older than the newest, skipping some moved or restored ones.
_MAX_FILE_AGE = "36500d"
# Keys are never evicted from streaming state, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def arrivals(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that appear under `input_dir`, regardless of file age.

    A backlog is processed in micro-batches of at most `files_per_batch` files.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.parquet(input_dir)


def build_checkpointed_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints in `folder` and runs every `interval`, or once if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/progress"
    ).trigger(**trigger)


def start_with_settings(
    spark: SparkSession, writer: DataStreamWriter, defaults: Mapping[str, str]
) -> StreamingQuery:
    """Start a streaming query, applying `defaults` to unset session configs until it terminates.

    A file sink rereads them for every batch from the session that started it.
    """

    def restore_on_termination(
        query: StreamingQuery, settings_stack: ExitStack
    ) -> None:
        # A failure reaches the caller through the query itself.
        with suppress(StreamingQueryException, Py4JError), settings_stack:
            query.awaitTermination()

    with ExitStack() as stack:
        stack.enter_context(settings(spark, defaults))
        query = writer.start()
        Thread(
            target=restore_on_termination, args=(query, stack.pop_all()), daemon=True
        ).start()
    return query


def for_each_batch(
    stream: DataFrame,
    folder: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `handler` with each batch's new or changed rows. A restart may replay a batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = build_checkpointed_writer(stream, folder, interval).outputMode("update")
    with settings(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.foreachBatch(process_batch).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task. An aggregate combines them
    before the shuffle, and a row is new as long as all its duplicates share one batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class IdempotentCountTable:
    """A small stored table of counts, to which each batch is added exactly once."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._table = SnapshotTable(spark, f"{folder}/table", schema)
        self._keys = keys

    def add(self, counts: DataFrame, batch_id: int) -> None:
        if batch_id <= self._table.versions.current().notes.get("batch_id", -1):
            # This is a replay after a restart. It must still run so that Spark commits its state.
            counts.write.format("noop").mode("append").save()
            return
        sums = (
            F.sum(name).alias(name)
            for name in self._table.columns
            if name not in self._keys
        )
        totals = self.read().unionByName(counts).groupBy(*self._keys).agg(*sums)
        self._table.replace(totals, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
