"""Stream files from a landing directory and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurekit.sources.csv import to_ddl_schema
from featurekit.sources.files import has_success_marker, list_names
from featurekit.sources.keyed_table import KeyedTable

BatchWriter = Callable[[DataFrame, int], None]

# State has a row per applicant or credit and never expires, so it would outgrow the default
# on-heap state store. Values set explicitly on the session take precedence over these.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files modified more than a week before the newest file it has read.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming query.

    With an ``interval`` such as "5 minutes" the query keeps running. Without one it processes all
    available data and stops, which suits a scheduled job. ``state_partitions`` overrides the
    session's shuffle partition count. Every batch commits each state partition, and the count
    cannot change after the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, regardless of file age."""
    reader = spark.readStream.schema(to_ddl_schema(column_types))
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint_dir: str,
    options: RunOptions,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``write_batch``."""
    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A query copies the session's settings when it starts.
    with temporary_settings(spark, settings):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**options.trigger())
            .start()
        )


def stage_stream(
    stream: DataFrame, folder: str, checkpoint_dir: str, options: RunOptions
) -> tuple[StreamingQuery, DataFrame]:
    """Stage a stream to Parquet exactly once; return the query and a stream of the staged data.

    Without an interval this blocks until all available data is staged, so that a downstream query
    started afterwards processes all of it.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(**options.trigger()).start(folder, format="parquet")
    if not options.interval:
        await_queries([query])
    return query, stream.sparkSession.readStream.schema(stream.schema).parquet(folder)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def make_upsert_writer(table: KeyedTable) -> BatchWriter:
    """Return an idempotent writer that upserts each batch into ``table``."""

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.upsert(updates, f"batch-{batch_id}"):
            # A replayed batch is already written, but must still be evaluated to commit its state.
            updates.write.format("noop").mode("overwrite").save()

    return write_batch


def make_append_writer(
    folder: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> BatchWriter:
    """Return an idempotent writer that saves each transformed batch as Parquet in ``batch=<id>``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch={batch_id}"
        if not has_success_marker(batch_df.sparkSession, path):
            transform(batch_df).write.parquet(path, mode="overwrite")

    return write_batch


def read_committed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed batches from a ``make_append_writer`` output directory."""
    names = (name for name in list_names(spark, folder) if name.startswith("batch="))
    batch_ids = sorted(int(name.removeprefix("batch=")) for name in names)
    paths = [f"{folder}/batch={batch_id}" for batch_id in batch_ids]
    # Batches are written sequentially, so only the last one can be uncommitted.
    if paths and not has_success_marker(spark, paths[-1]):
        paths.pop()
    if not paths:
        raise FileNotFoundError(f"No finished batch in {folder}")
    return spark.read.parquet(*paths)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
