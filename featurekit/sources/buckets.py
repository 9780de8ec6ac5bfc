"""Hash-partitioned Parquet tables, where key lookups scan only the relevant buckets."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurekit.sources.files import (
    exists,
    has_success_marker,
    write_success_marker,
    read_json,
    write_json,
)


@dataclass(frozen=True)
class BucketedTable:
    """A single version of a bucketed table, stored under ``<version>/rows/bucket=<n>``.

    An upsert writes only the affected buckets to the next version, whose ``layout.json`` points
    to the unchanged ones. Committed versions are immutable, so writes are safe to retry.
    """

    spark: SparkSession
    folder: str
    key: str
    version: int = 0

    @classmethod
    def create(
        cls, df: DataFrame, folder: str, key: str, num_buckets: int | None = None
    ) -> BucketedTable:
        """Write version 0 unless committed, defaulting to one bucket per shuffle partition."""
        table = cls(df.sparkSession, folder, key)
        num_buckets = num_buckets or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        table._write(
            df,
            {"buckets": num_buckets, "schema": df.schema.jsonValue(), "versions": {}},
        )
        return table

    def is_stored(self) -> bool:
        """Return whether this version has been committed with a success marker."""
        return has_success_marker(self.spark, f"{self.folder}/{self.version}")

    def at_version(self, version: int) -> BucketedTable:
        """Return the table as of ``version``; each upsert increments the version by one."""
        return replace(self, version=version)

    def columns(self) -> list[str]:
        """Return the column names from the stored schema."""
        return StructType.fromJson(self._layout()["schema"]).names

    def read(self) -> DataFrame:
        """Read all rows of this version."""
        layout = self._layout()
        return self._read(
            [str(bucket_id) for bucket_id in range(layout["buckets"])], layout
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the keys in ``keys_df`` hash to."""
        layout = self._layout()
        return self._read(self._touched(keys_df, layout), layout)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``keys_df``. Adaptive query execution handles skewed keys."""
        return self.buckets_of(keys_df).join(
            keys_df.select(self.key), self.key, "left_semi"
        )

    def upsert(self, updates_df: DataFrame) -> BucketedTable:
        """Upsert ``updates_df``, replacing all rows with matching keys; return the next version."""
        layout = self._layout()
        next_table = self.at_version(self.version + 1)
        affected_buckets = self._touched(updates_df, layout)
        unchanged_df = self._read(affected_buckets, layout).join(
            updates_df.select(self.key), self.key, "left_anti"
        )
        layout["versions"] |= dict.fromkeys(affected_buckets, next_table.version)
        # This union order runs the write in the table's session; a stream's session cannot rebalance.
        next_table._write(unchanged_df.unionByName(updates_df), layout)
        return next_table

    def _layout(self) -> dict[str, Any]:
        return read_json(self.spark, f"{self.folder}/{self.version}/layout.json")

    def _bucket(self, layout: dict[str, Any]) -> Column:
        key = F.col(self.key).cast(
            StructType.fromJson(layout["schema"])[self.key].dataType
        )
        return F.pmod(F.xxhash64(key), F.lit(layout["buckets"])).alias("bucket")

    def _touched(self, keys_df: DataFrame, layout: dict[str, Any]) -> list[str]:
        return [
            str(row.bucket)
            for row in keys_df.select(self._bucket(layout)).distinct().collect()
        ]

    def _read(self, bucket_ids: list[str], layout: dict[str, Any]) -> DataFrame:
        paths = [
            f"{self.folder}/{layout['versions'].get(bucket_id, 0)}/rows/bucket={bucket_id}"
            for bucket_id in bucket_ids
        ]
        # Empty buckets have no partition directory.
        existing_paths = [path for path in paths if exists(self.spark, path)]
        return self.spark.read.schema(StructType.fromJson(layout["schema"])).parquet(
            *existing_paths
        )

    def _write(self, df: DataFrame, layout: dict[str, Any]) -> None:
        if self.is_stored():
            return
        version_dir = f"{self.folder}/{self.version}"
        bucketed_df = df.select("*", self._bucket(layout)).hint("rebalance", "bucket")
        bucketed_df.write.parquet(
            f"{version_dir}/rows", mode="overwrite", partitionBy="bucket"
        )
        write_json(self.spark, f"{version_dir}/layout.json", layout)
        write_success_marker(self.spark, version_dir)
