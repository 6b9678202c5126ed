"""Versioned result tables with atomic writes that are safe to retry or interrupt.

Each write goes to a new version directory and becomes visible only once its commit marker exists.
Nothing is overwritten or deleted, so a failed job leaves the previous result intact, and a job can
read the table it is about to replace.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.functions.ordering import hash_prefixed_keys
from cohortkit.sources.files import FileSystemClient, escape_glob_paths
from cohortkit.sources.key_sets import KeySet, build_bloom_filter
from cohortkit.sources.literals import create_empty_df
from cohortkit.sources.workspace import materialize

_COMMIT_MARKER = "_FINISHED"
_VERSION_PATTERN = re.compile(r"v(\d{8})-(?:full|changes|since(\d{8}))")


def _numbers(version_dir: str) -> range:
    """Return the range of version numbers that a directory covers, ending with its own."""
    version, start_version = _VERSION_PATTERN.findall(version_dir)[-1]
    return range(
        0 if version_dir.endswith("-full") else int(start_version or version),
        int(version) + 1,
    )


class VersionStore:
    """Manages the numbered version directories under a root path.

    A ``full`` version is a snapshot that supersedes all earlier versions, a ``changes`` version is
    a delta on top of them, and a ``since<number>`` version replaces the deltas from that number
    onward. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = FileSystemClient(spark)

    def _folders(self) -> list[str]:
        names = filter(_VERSION_PATTERN.fullmatch, self._files.names_in(self.root))
        return [f"{self.root}/{name}" for name in names]

    def live(self) -> list[str]:
        """Return the directories of the latest committed snapshot and its deltas, if any."""
        live_dirs = []
        for version_dir in reversed(self._folders()):
            is_superseded = bool(live_dirs) and _numbers(version_dir)[-1] in _numbers(
                live_dirs[0]
            )
            if not is_superseded and self._files.exists(
                f"{version_dir}/{_COMMIT_MARKER}"
            ):
                live_dirs.insert(0, version_dir)
        return live_dirs

    def current(self) -> str:
        """Return the directory of the latest committed snapshot."""
        live_dirs = self.live()
        if not live_dirs:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        return live_dirs[0]

    def superseded(self) -> list[str]:
        """Return the superseded version directories, which a retention policy may delete."""
        live_dirs = self.live()
        return [
            path
            for path in self._folders()
            if live_dirs and path < live_dirs[-1] and path not in live_dirs
        ]

    @contextmanager
    def publish(self, version_type: str = "full") -> Iterator[str]:
        """Yield a new version directory, and commit it if the block exits without an error."""
        version_dirs = self._folders()
        next_version = _numbers(version_dirs[-1]).stop if version_dirs else 1
        version_dir = f"{self.root}/v{next_version:08d}-{version_type}"
        yield version_dir
        self._files.create_marker(f"{version_dir}/{_COMMIT_MARKER}")


class SnapshotTable:
    """A Parquet table whose entire contents are replaced atomically on each write."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.versions = VersionStore(spark, root)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema.toDDL())
        df = self.spark.read.schema(self.schema).parquet(*escape_glob_paths(paths))
        return df.select(*self.schema.names)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.versions.live())

    def read(self) -> DataFrame:
        """Return the current snapshot, isolated from later writes. Empty before the first write."""
        return self._scan(self.versions.live())

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's contents."""
        with self.versions.publish() as version_dir:
            rows.select(*self.schema.names).write.partitionBy(*partition_by).parquet(
                version_dir
            )


class UpsertTable(SnapshotTable):
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    An upsert writes only the changed rows, as a delta layer on top of the earlier layers. A lookup
    scans only the key columns, then reads full rows from just the files with a matching key; no
    other rows are shuffled. Beyond ``max_changes`` layers, the newest are compacted into one layer
    clustered by key. An older layer is included in a compaction only once the newer ones reach
    half its size, so a small update never rewrites a large history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        super().__init__(spark, root, schema)
        self.key = list(key)
        self.max_changes = max_changes

    def _newest(
        self, layers: Sequence[Sequence[str]], key_set: KeySet | None = None
    ) -> DataFrame:
        """Return the latest row per key across ``layers``, given as path lists, oldest first."""
        layer_dfs = [
            self._scan(paths).withColumn("_layer", F.lit(i))
            for i, paths in enumerate(layers)
        ]
        df = reduce(DataFrame.unionByName, layer_dfs) if layer_dfs else self._scan([])
        df = key_set.matching(df) if key_set else df
        if len(layers) <= 1:
            return df.drop("_layer")
        latest_row = F.max_by(F.struct(*self.schema.names), "_layer").alias("row")
        return df.groupBy(hash_prefixed_keys(*self.key)).agg(latest_row).select("row.*")

    def _overlay(self, version_dirs: Sequence[str]) -> DataFrame:
        """Merge consecutive layers, avoiding a full shuffle of the first and largest one."""
        if len(version_dirs) <= 1:
            return self._scan(version_dirs)
        base_dir, *delta_dirs = version_dirs
        unchanged_df = KeySet(self._scan(delta_dirs).select(self.key)).other(
            self._scan([base_dir])
        )
        return unchanged_df.unionByName(
            self._newest([[delta_dir] for delta_dir in delta_dirs])
        )

    def read(self) -> DataFrame:
        return self._overlay(self.versions.live())

    def lookup(self, key_set: KeySet) -> DataFrame:
        """Return the stored rows matching ``key_set``, which may use a subset of the key columns."""
        if not (live_dirs := self.versions.live()):
            return self._scan([])
        index_df = self._scan(live_dirs).select(*key_set.columns, "_metadata.file_path")
        matched_files = (
            key_set.matching(index_df).select("file_path").distinct().collect()
        )
        file_paths = sorted(unquote(path) for (path,) in matched_files)
        return self._newest(
            [list(layer) for _, layer in groupby(file_paths, dirname)], key_set
        )

    def _fold(self) -> None:
        live_dirs = self.versions.live()
        layer_sizes = list(map(FileSystemClient(self.spark).size, live_dirs))
        start = len(live_dirs) - 2
        while start > 0 and layer_sizes[start - 1] <= 2 * sum(layer_sizes[start:]):
            start -= 1
        compacted_df = self._overlay(live_dirs[start:]).repartitionByRange(*self.key)
        version_type = (
            f"since{_numbers(live_dirs[start]).start:08d}" if start else "full"
        )
        with self.versions.publish(version_type) as version_dir:
            compacted_df.sortWithinPartitions(*self.key).write.parquet(version_dir)

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must be unique by key. This operation is idempotent."""
        live_dirs = self.versions.live()
        with self.versions.publish("changes" if live_dirs else "full") as version_dir:
            rows.select(*self.schema.names).write.parquet(version_dir)
        if live_dirs and len(live_dirs) >= self.max_changes:
            self._fold()

    def merge(self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame]) -> None:
        """Union ``rows`` with stored rows that share their keys, apply ``resolve``, and upsert.

        ``resolve`` must reduce any DataFrame with the table's schema to one row per key.
        """
        rows = rows.select(*self.schema.names)
        if self.exists():
            rows = rows.unionByName(self.lookup(KeySet.of(rows, self.key)))
        self.upsert(resolve(rows))

    def revise(
        self,
        rows: DataFrame,
        group_columns: list[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Like :meth:`merge`, but match stored rows on ``group_columns``, a subset of the key.

        ``rows`` may omit columns. Only the new or changed rows from ``resolve`` are written.
        """
        rows = materialize(rows)
        existing_df = materialize(self.lookup(KeySet(rows.select(group_columns))))
        resolved_df = resolve(existing_df.unionByName(rows, allowMissingColumns=True))
        self.upsert(resolved_df.select(*self.schema.names).subtract(existing_df))


class AppendOnlyTable(UpsertTable):
    """A keyed table that keeps the first row written for each key, so its layers never overlap.

    If the key is expensive to compute, ``traits`` names cheaper columns that distinguish most rows
    and are hashed to find duplicate candidates. Rows with the same key must have the same values
    in these columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        max_changes: int = 16,
        traits: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, key, max_changes)
        self.traits = list(traits or key)

    def _overlay(self, version_dirs: Sequence[str]) -> DataFrame:
        return self._scan(version_dirs)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, F.xxhash64(*self.traits).alias("_hash"))

    def _repeat_test(self, rows: DataFrame, existing_df: DataFrame) -> Column:
        """Return a Bloom filter for the hashes in ``rows`` shared with another new or stored row."""
        hashes_df = materialize(rows.select("_hash"))
        if self.exists():
            hashes_df = hashes_df.unionByName(
                existing_df.select("_hash").where(build_bloom_filter(hashes_df))
            )
        duplicate_hashes_df = hashes_df.groupBy("_hash").count().where("count > 1")
        return build_bloom_filter(materialize(duplicate_hashes_df.select("_hash")))

    def _first_of_new_keys(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and drop the keys that are already in ``existing_df``."""
        existing_keys_df = existing_df.select(self.key).hint("merge").alias("known")
        join_condition = F.expr(
            " AND ".join(f"arrived.{name} <=> known.{name}" for name in self.key)
        )
        return (
            rows.dropDuplicates(self.key)
            .alias("arrived")
            .join(existing_keys_df, join_condition, "left_anti")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Append one row from ``rows`` for each key that is not already stored.

        A row with a unique ``traits`` hash is new and is written without a shuffle. Only the rest
        are deduplicated by key, within each input partition first, so a heavily duplicated row
        does not cause skew. ``rows`` is read three times and must be deterministic.
        """
        rows = self._hashed(rows)
        existing_df = self._hashed(self.read())
        maybe_duplicate = self._repeat_test(rows, existing_df)
        deduplicated_df = self._first_of_new_keys(
            rows.where(maybe_duplicate), existing_df.where(maybe_duplicate)
        )
        super().upsert(
            rows.where(~maybe_duplicate).unionByName(deduplicated_df).drop("_hash")
        )
