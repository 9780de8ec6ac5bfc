"""Shared Spark helpers for corpus operators: input cleanup, materialization, joins and UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featurekit.llm.arrays import unpack
from featurekit.operators.joins import find_hot_keys, lookup_join
from featurekit.sources.files import resolve_hadoop_path
from featurekit.sources.parquet import write_parquet
from featurekit.sources.scratch import create_scratch_dir
from featurekit.streaming.runner import temporary_settings
from featurekit.workers import spare_loaded_modules

# One batch of output: an array or a list for each column of the schema.
Columns = Sequence[Sequence]

_BLOCK_BYTES = 1 << 19

# Shuffle files are not needed once a table is materialized, and some hold the entire corpus.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# For unique values, Parquet builds a full dictionary page before falling back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a NULL ``key`` and keep the row with the greatest ``content`` for each key.

    Only the keys are shuffled, unless there are duplicates or the input has too few partitions to
    use most of the cluster (for example, a single small file).
    """
    valid_df = df.where(F.isnotnull(key))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_rows_per_key, num_partitions = (
        valid_df.select(key, F.spark_partition_id().alias("piece"))
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.min("piece").alias("piece"))
        .agg(F.zeroifnull(F.max("rows")), F.approx_count_distinct("piece"))
        .first()
    )
    if max_rows_per_key <= 1:
        return (
            valid_df.repartition(parallelism, key)
            if 2 * num_partitions <= parallelism
            else valid_df
        )
    rank = F.struct(F.col(content), F.xxhash64(F.to_json(F.struct("*"))))
    return (
        valid_df.select(key, F.struct("*").alias("row"), rank.alias("rank"))
        .groupBy(key)
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def sanitize_text(name: str) -> Column:
    """Return the column as valid UTF-8, replacing NULL with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def prepare_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate documents and select ``doc_id``, sanitized ``text`` and ``extra_cols``."""
    return deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), sanitize_text("text"), *extra_cols
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so it survives executor loss."""
    return _materialize(df, create_scratch_dir(df.sparkSession, "table"))


@contextmanager
def stored_briefly(df: DataFrame, of_hashes: bool = False) -> Iterator[DataFrame]:
    """Materialize a large table like ``store``, and delete it when the context exits.

    Set ``of_hashes`` to disable Parquet dictionary encoding for tables of hash values.
    """
    folder = create_scratch_dir(df.sparkSession, "table")
    try:
        with temporary_settings(
            df.sparkSession, _NO_DICTIONARY_ENCODING if of_hashes else {}
        ):
            materialized_df = _materialize(df, folder)
        yield materialized_df
    finally:
        file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
        file_system.delete(hadoop_path, True)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join materialized rows to a lookup table with unique keys, salting hot keys to limit skew."""
    return lookup_join(rows, lookup, key, how, find_hot_keys(rows, key))


def bounded_sample(materialized_df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows for model fitting by hashing ``key``.

    Rows are prefiltered within each partition, so only about ``2 * size`` reach a single task.
    """
    unit_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(materialized_df.count(), 1)
    return (
        materialized_df.where(unit_hash <= fraction).orderBy(unit_hash, key).limit(size)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a file system and path for streaming in a task."""
    return fs.FileSystem.from_uri(uri)


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``work`` with ``mapInArrow``, converting the columns it yields to the schema's types."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if len(batch)):
            if columns:
                yield pa.record_batch(list(columns), schema=arrow_schema)
        spare_loaded_modules()

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of up to 512 KiB of ``column`` plus one value."""
    for batch in batches:
        block_ids = unpack(batch[column])[1][:-1] // _BLOCK_BYTES
        boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).tolist()
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``work`` to blocks of complete texts sized to fit in the CPU cache."""
    return map_batches(
        df, lambda batches: map(work, iter_text_blocks(batches, column)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``work`` to batches of complete groups, passing the group offsets within each batch.

    Unlike ``applyInArrow``, this avoids a Python call per group, which matters when most groups
    have only one or two rows. Keys must be integers, and the caller must bound the group size. If
    ``num_partitions`` is set, groups are partitioned by the last key modulo that number, because
    hash partitioning distributes a small number of groups unevenly.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
        return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = next(batches, None)
        for batch in batches:
            complete_offsets = get_group_offsets(buffer)[:-1]
            if complete_offsets[-1]:
                yield work(buffer.slice(0, complete_offsets[-1]), complete_offsets)
            buffer = pa.concat_batches([buffer.slice(complete_offsets[-1]), batch])
        if buffer is not None:
            yield work(buffer, get_group_offsets(buffer))

    if num_partitions:
        partitioned_df = df.repartitionById(
            num_partitions, F.pmod(keys[-1], F.lit(num_partitions)).cast("int")
        )
    else:
        partitioned_df = df.repartition(*keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys), process_partition, schema
    )


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_parquet(df, f"{folder}/rows")
