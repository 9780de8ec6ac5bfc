"""A Parquet table with one row per key and atomic, idempotent upserts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.sources.files import has_success_marker, list_names, get_dir_size

_VERSION_NAME = re.compile(r"(\d+)-(full|changes|since\d+)-([\w.-]+)")

# Compaction skips a version that is more than this many times the size of all later ones combined.
_MERGE_RATIO = 4


class _Version(NamedTuple):
    """A directory covering versions ``since`` to ``number``; ``since=0`` is a full snapshot."""

    number: int
    since: int
    change_id: str
    path: str

    @classmethod
    def named(cls, match: re.Match, folder: str) -> _Version:
        number, kind, change_id = match.groups()
        since = {"full": "0", "changes": number}.get(kind, kind.removeprefix("since"))
        return cls(int(number), int(since), change_id, f"{folder}/{match[0]}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports a single writer and concurrent readers.

    Every upsert writes a new version directory, and readers only see committed versions, so an
    interrupted write leaves either the old or the new table intact. An upsert writes only a delta;
    after ``compact_after`` deltas, they are compacted to keep reads fast. Older data is rewritten
    only once later deltas reach a quarter of its size, so compaction cost scales with the volume
    of changes rather than the table size. Nothing is overwritten or deleted.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    compact_after: int = 16

    def has_applied(self, change_id: str) -> bool:
        """Return whether an upsert with this change id has been committed."""
        return self._is_among(change_id, self._versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        versions = self._current(self._versions())
        if not versions:
            raise FileNotFoundError(
                f"No finished version of the table in {self.folder}"
            )
        return self._overlay(*self._load(versions))

    def upsert(self, df: DataFrame, change_id: str) -> bool:
        """Upsert the rows of ``df``, which must have unique keys.

        Returns False without evaluating ``df`` if ``change_id`` was already applied.
        """
        if not _VERSION_NAME.fullmatch(f"0-full-{change_id}"):
            raise ValueError(
                f"A change id holds letters, digits, '_', '.' and '-': {change_id!r}"
            )
        versions = self._versions()
        if self._is_among(change_id, versions):
            return False
        active = self._current(versions)
        number = versions[-1].number + 1 if versions else 1
        active.append(self._write(df, number, number if active else 0, change_id))
        # Compact from the written files so df is evaluated only once, as streaming state requires.
        if len(active) > self.compact_after:
            to_compact = self._worth_merging(active)
            self._write(
                self._overlay(*self._load(to_compact)),
                number + 1,
                to_compact[0].since,
                change_id,
            )
        return True

    def superseded(self) -> list[str]:
        """Return the directories that new reads no longer use, for a retention job to clean up.

        Keep their ``_SUCCESS`` markers for as long as replayed change ids need to be detected.
        """
        versions = self._versions()
        active = self._current(versions)
        latest_number = active[-1].number if active else 0
        return [
            v.path for v in versions if v.number < latest_number and v not in active
        ]

    def _write(
        self, df: DataFrame, number: int, since: int, change_id: str
    ) -> _Version:
        kind = {0: "full", number: "changes"}.get(since, f"since{since}")
        path = f"{self.folder}/{number:08d}-{kind}-{change_id}"
        df.write.parquet(path)
        return _Version(number, since, change_id, path)

    def _worth_merging(self, active: list[_Version]) -> list[_Version]:
        """Select the latest versions to compact (at least two), skipping much larger older ones."""
        sizes = [get_dir_size(self.spark, version.path) for version in active]
        while len(sizes) > 2 and sizes[0] > _MERGE_RATIO * sum(sizes[1:]):
            del sizes[0]
        return active[-len(sizes) :]

    def _is_among(self, change_id: str, versions: Sequence[_Version]) -> bool:
        attempts = (version for version in versions if version.change_id == change_id)
        return any(has_success_marker(self.spark, attempt.path) for attempt in attempts)

    def _versions(self) -> list[_Version]:
        """List all versions, including uncommitted ones, oldest first."""
        matches = map(_VERSION_NAME.fullmatch, list_names(self.spark, self.folder))
        return sorted(_Version.named(match, self.folder) for match in matches if match)

    def _current(self, versions: Sequence[_Version]) -> list[_Version]:
        """Return committed, non-superseded versions in order, starting with the full snapshot."""
        active: list[_Version] = []
        for version in reversed(versions):
            is_superseded = active and version.number >= active[0].since
            if not is_superseded and has_success_marker(self.spark, version.path):
                active.insert(0, version)
        return active

    def _load(self, versions: Sequence[_Version]) -> list[DataFrame]:
        base = self.spark.read.parquet(versions[0].path)
        reader = self.spark.read.schema(base.schema)
        return [base, *(reader.parquet(version.path) for version in versions[1:])]

    def _overlay(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        """Return the latest row per key. ``base`` is not shuffled if only a few keys changed."""
        if not deltas:
            return base
        numbered_deltas = (
            df.withColumn("_number", F.lit(i)) for i, df in enumerate(deltas)
        )
        updates = reduce(DataFrame.unionByName, numbered_deltas)
        # Wrap the join keys in a struct to make the comparison null-safe.
        key = F.struct(*self.keys)
        unchanged = base.join(
            updates.select(key.alias("_key")), key == F.col("_key"), "left_anti"
        )
        if len(deltas) > 1:
            latest_number = F.max("_number").over(Window.partitionBy(*self.keys))
            updates = updates.withColumn("_newest", latest_number).where(
                "_number = _newest"
            )
        return unchanged.unionByName(updates.select(base.columns))
