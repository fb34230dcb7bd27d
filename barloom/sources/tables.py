"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job would lose the table and a merge
could not read the data it replaces. Instead, each write goes to a new folder and then publishes a
small numbered commit file listing the active folders. Nothing is ever deleted. A table supports
only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    lit,
    max_by,
    quarter,
    year,
)
from pyspark.sql.types import StructType

from barloom.partitioning import hash_bucket
from barloom.sources import folders
from barloom.sources.inputs import no_rows

NUM_BUCKETS = 16

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_COMMIT = "_commit"
# Tiered compaction: this many same-tier folders in a partition are merged into one of the next tier.
_COMPACTION_FACTOR = 8
_EMPTY_COMMIT = dict(
    version=0,
    batch_id=None,
    schema=None,
    folders={},
    additions={},
    newest=None,
    notes={},
)


def quarter_partition(date_column: str) -> Column:
    """Partition by quarter, e.g. 2024q4. Loads mostly touch recent dates, so old quarters rarely change."""
    return concat_ws("q", year(date_column), quarter(date_column))


def bucket_partition(key: str) -> Column:
    """Partition by a hash bucket of the key, for tables that are read and updated by key."""
    return hash_bucket(key, NUM_BUCKETS).cast("string")


def get_lookback_quarters(as_of: date, lookback_days: int) -> set[str]:
    """Return the `quarter_partition` values that overlap the lookback window."""
    days = (as_of - timedelta(offset) for offset in range(lookback_days))
    return {f"{day.year}q{(day.month + 2) // 3}" for day in days}


class Table:
    """A versioned table, optionally partitioned by a low-cardinality expression with path-safe values.

    Writers may pass the `batch_id` of a streaming micro-batch. Batches that are already committed
    are skipped, which makes replays after a restart idempotent. Writers may also pass `notes`:
    metadata, such as the source of the rows, that is committed together with the data.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = spark
        self.path = path
        self.partition = partition

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""

        def is_uncommitted(version: int) -> bool:
            return not folders.exists(self.spark, self._commit_file(version))

        # A stream's commit log grows without bound, so use exponential search instead of listing it.
        upper_bound = next(
            2**exponent for exponent in count() if is_uncommitted(2**exponent)
        )
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    @property
    def notes(self) -> dict:
        """The writer-supplied metadata in the latest commit."""
        return self._head()["notes"]

    def read(
        self,
        partitions: Collection[str] | None = None,
        or_empty: StructType | str | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally from the given partitions only.

        If a schema is passed as `or_empty`, a missing table is read as an empty DataFrame.
        """
        head = self._head()
        if not head["version"] and or_empty is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}.")
        return self._scan(
            head, head["folders"] if partitions is None else partitions, or_empty
        ).drop(_COMMIT)

    def matching(
        self, keys: DataFrame, or_empty: StructType | str | None = None
    ) -> DataFrame:
        """Semi-join the table with `keys`, scanning only the partitions those keys belong to."""
        return self._scan(
            self._head(), self._partitions_of(keys), or_empty, keys.distinct()
        ).drop(_COMMIT)

    def replace(
        self,
        rows: DataFrame,
        notes: dict | None = None,
        partitions: Collection[str] = (),
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        head = self._head() | ({} if partitions else {"newest": None, "notes": {}})
        self._commit(head, rows, dropping=partitions or head["folders"], notes=notes)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without modifying existing ones."""
        head = self._head()
        if not _is_batch_committed(head, batch_id):
            self._commit(head, rows, dropping=(), batch_id=batch_id)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        version: str = _COMMIT,
        notes: dict | None = None,
    ) -> None:
        """Upsert `rows`, which must be unique by key, using merge-on-read.

        Readers get each key's row with the highest `version` column, by default the last one written.
        """
        head = self._head() | {"newest": {"keys": list(keys), "version": version}}
        if not _is_batch_committed(head, batch_id):
            rows = (
                rows.withColumn(_COMMIT, lit(head["version"] + 1))
                if version == _COMMIT
                else rows
            )
            self._commit(head, rows, dropping=(), batch_id=batch_id, notes=notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Rewrite only the partitions affected by `changes` with `merge_fn(existing, changes)`.

        Do not mix `merge` and `upsert` on the same table.
        """
        head = self._head()
        if _is_batch_committed(head, batch_id):
            return
        changes.persist()
        try:
            partitions = self._partitions_of(changes)
            self._commit(
                head,
                merge_fn(self._scan(head, partitions, changes.schema), changes),
                partitions,
                batch_id,
                notes,
            )
        finally:
            changes.unpersist()

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for cleanup by a retention policy."""
        active_folders = {
            name.split("/")[0]
            for names in self._head()["folders"].values()
            for name in names
        }
        all_folders = folders.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _head(self) -> dict:
        version = self.version
        return _EMPTY_COMMIT | (
            json.loads(folders.read_text(self.spark, self._commit_file(version)))
            if version
            else {}
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        if self.partition is None:
            return {_DEFAULT_PARTITION}
        return set(rows.agg(collect_set(self.partition)).first()[0])

    def _scan(
        self,
        head: dict,
        partitions: Collection[str],
        fallback_schema: StructType | str | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        schema = (
            StructType.fromJson(head["schema"]) if head["schema"] else fallback_schema
        )

        def read_partitions(parts: Collection[str]) -> DataFrame:
            paths = [
                f"{self.path}/data/{name}"
                for part in sorted(parts)
                for name in head["folders"].get(part, [])
            ]
            rows = (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else no_rows(self.spark, schema)
            )
            return rows if keys is None else rows.join(keys, keys.columns, "left_semi")

        parts_to_merge = {
            part
            for part in partitions
            if head["newest"] and len(head["folders"].get(part, [])) > 1
        }
        df = read_partitions(set(partitions) - parts_to_merge)
        return (
            df.unionByName(
                _get_latest_rows(read_partitions(parts_to_merge), **head["newest"])
            )
            if parts_to_merge
            else df
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write the rows to a new data folder and return the relative path of each partition."""
        name = folders.generate_folder_name()
        target = f"{self.path}/data/{name}"
        if self.partition is None:
            rows.write.parquet(target)
            return {_DEFAULT_PARTITION: name}
        # Rebalancing splits a large partition across tasks and coalesces a small one into one file.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(target)
        return {
            child.removeprefix(f"{_PARTITION_COLUMN}="): f"{name}/{child}"
            for child in folders.list_names(self.spark, target)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _commit(
        self,
        head: dict,
        rows: DataFrame,
        dropping: Collection[str],
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        active_folders = {
            part: names
            for part, names in head["folders"].items()
            if part not in dropping
        }
        write_counts = {part: head["additions"].get(part, 0) for part in active_folders}
        commit = head | {
            "version": head["version"] + 1,
            "batch_id": head["batch_id"] if batch_id is None else batch_id,
            "schema": rows.schema.toNullable().jsonValue(),
            "folders": active_folders,
            "additions": write_counts,
            "notes": notes or head["notes"],
        }
        to_compact = {}
        for part, name in self._write(rows).items():
            active_folders[part], write_counts[part] = [
                *active_folders.get(part, []),
                name,
            ], write_counts.get(part, 0) + 1
            if write_counts[part] % _COMPACTION_FACTOR == 0:
                to_compact[part] = active_folders[part][
                    -_count_folders_to_compact(write_counts[part]) :
                ]
        if to_compact:
            for part, name in self._write(
                self._scan(commit | {"folders": to_compact}, to_compact, None)
            ).items():
                active_folders[part] = [
                    *active_folders[part][: -len(to_compact[part])],
                    name,
                ]
        folders.publish_text(
            self.spark, self._commit_file(commit["version"]), json.dumps(commit)
        )


def _is_batch_committed(head: dict, batch_id: int | None) -> bool:
    return None not in (batch_id, head["batch_id"]) and batch_id <= head["batch_id"]


def _count_folders_to_compact(n_writes: int) -> int:
    """Return how many of a partition's most recent folders to compact after `n_writes` writes.

    Compaction cascades through tiers, so folder count and write amplification grow logarithmically.
    """
    return (
        1
        if n_writes % _COMPACTION_FACTOR
        else _COMPACTION_FACTOR
        - 1
        + _count_folders_to_compact(n_writes // _COMPACTION_FACTOR)
    )


def _get_latest_rows(rows: DataFrame, keys: list[str], version: str) -> DataFrame:
    row_version = coalesce(version, lit(0))
    return rows.groupBy(*keys).agg(
        *[
            max_by(column, row_version).alias(column)
            for column in rows.columns
            if column not in keys
        ]
    )


def save_table(
    rows: DataFrame,
    path: str,
    partition: Column | None = None,
    notes: dict | None = None,
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads the saved table."""
    table = Table(rows.sparkSession, path, partition)
    table.replace(rows, notes)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of the table at `path`."""
    return Table(spark, path).read()
