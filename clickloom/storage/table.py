"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and can't overwrite a path that the same plan
reads. Each change is therefore written to a new directory under `data/` and committed by a numbered manifest under
`versions/`, which lists each partition's directories. A job that fails before committing leaves the table unchanged.

Only one writer can commit a given version, so concurrent jobs can share a table. Replaced directories stay on disk for
in-flight readers; `unused_folders` lists them for an external retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from clickloom.storage.files import Folder

# Number of writes in a compaction tier that triggers a merge into the next tier.
WRITES_PER_TIER = 8
_UNPARTITIONED_KEY = ""


class _WriteConflictError(Exception):
    """A concurrent writer modified the partitions that a change was computed from."""


class Table:
    """A versioned table at `path`, optionally partitioned by one non-null date or integer column.

    Each commit can include metadata (`notes`), such as a micro-batch id, which is committed atomically with the data.
    Callable metadata values are evaluated after the data is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._ddl = schema
        self._root = Folder(spark, path)
        self._known_version = 0
        self._pinned_version: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with the schema and partitioning it was created with."""
        first_manifest = json.loads(
            Folder(spark, path).read_text(_version_file_path(1))
        )
        return cls(
            spark, path, first_manifest["schema"], first_manifest["partition_by"]
        )

    @property
    def version(self) -> int:
        """The table version, equal to the number of commits."""
        return (
            self._latest_version()
            if self._pinned_version is None
            else self._pinned_version
        )

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest value for each key."""
        return self._state(self.version)["notes"]

    @property
    def partitions(self) -> dict[str, list[str]]:
        """A mapping from partition value to the write directories that hold its data."""
        return self._state(self.version)["partitions"]

    def read(
        self, partitions: Iterable | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the current version. If `partitions` is given, files in other partitions are neither listed nor opened.

        `with_file` adds a `file` column with each row's source file, in the format `append` expects for `retiring`.
        """
        manifest = self._state(self.version)
        selected = (
            manifest["partitions"] if partitions is None else map(str, partitions)
        )
        return self._scan(
            {value: manifest["partitions"].get(value, []) for value in selected},
            manifest["retired"],
            with_file,
        )

    def read_added(self, since_version: int) -> DataFrame:
        """Read the current rows that were written after `since_version`."""
        previous = self._state(since_version)["partitions"]
        manifest = self._state(self.version)
        added = {
            value: set(writes) - set(previous.get(value, []))
            for value, writes in manifest["partitions"].items()
        }
        return self._scan(added, manifest["retired"])

    def append(
        self,
        rows: DataFrame,
        *,
        replacing: Iterable = (),
        retiring: Iterable[str] = (),
        rebalance: bool = True,
        only_if: Callable[[], bool] = lambda: True,
        **notes,
    ) -> None:
        """Append rows, dropping the partitions in `replacing` and the files in `retiring` in the same commit.

        Disable `rebalance` to avoid a shuffle if the rows are already roughly clustered by partition. `only_if` is
        evaluated after the data is written; if it returns false, the commit is skipped.
        """
        write = self._write(rows, rebalance)
        if only_if():
            self._commit(
                write, notes, cleared=set(map(str, replacing)), retired=list(retiring)
            )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable = (),
        *,
        rebalance: bool = True,
        **notes,
    ) -> None:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned.

        The listed `partitions` are also overwritten, and end up empty if they have no new rows. Others are unchanged.
        """
        write = self._write(rows, rebalance)
        self._commit(
            write,
            notes,
            cleared={*map(str, partitions), *self._written_partitions(write)},
        )

    def update(self, transaction: Callable[[Table], None]) -> None:
        """Run a single-commit read-modify-write with optimistic concurrency control.

        `transaction` receives a snapshot of the table, and is retried if another writer commits first to the
        partitions it writes. Only those partitions are checked for conflicts.
        """
        while True:
            snapshot = copy(self)
            snapshot._pinned_version = self.version
            with suppress(_WriteConflictError):
                return transaction(snapshot)

    def compact(self) -> None:
        """Compact each partition that spans multiple writes into a single directory."""

        def compact_partitions(table: Table) -> None:
            if fragmented := [
                value for value, writes in table.partitions.items() if len(writes) > 1
            ]:
                table.replace(table.read(fragmented))

        self.update(compact_partitions)

    def merge_small_writes(self) -> None:
        """Run tiered compaction on each partition. Call after each small append; requires a single writer.

        After n appends, a partition has O(log n) writes and each row has been rewritten O(log n) times.
        """
        manifest = self._state(self.version)
        for value, writes in manifest["partitions"].items():
            for tier in set(map(_parse_compaction_tier, writes)):
                if (
                    len(
                        tier_writes := [
                            write
                            for write in writes
                            if _parse_compaction_tier(write) == tier
                        ]
                    )
                    >= WRITES_PER_TIER
                ):
                    merged = self._write(
                        self._scan({value: tier_writes}, manifest["retired"]),
                        rebalance=True,
                        tier=tier + 1,
                    )
                    self._commit(
                        merged, {}, absorbed={(value, write) for write in tier_writes}
                    )

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version. Call only while no job is writing."""
        current = self.partitions
        return [
            self._root.path_of(f"data/{self._folder(write, value)}")
            for write in self._root.list("data")
            for value in self._written_partitions(write)
            if write not in current.get(value, [])
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version, step = self._known_version, 1
        while step:
            if self._root.exists(_version_file_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._known_version = version
        return version

    def _write(self, rows: DataFrame, rebalance: bool, tier: int = 0) -> str:
        write = f"write={tier}-{uuid.uuid4().hex}"
        partition_columns = [self.partition_by] if self.partition_by else []
        output_df = rows.selectExpr(*self.schema.names).to(self.schema)
        if rebalance:
            # Produce a few evenly sized files per partition, and split skewed partitions across tasks.
            output_df = output_df.hint("rebalance", *partition_columns)
        output_df.write.partitionBy(*partition_columns).parquet(
            self._root.path_of(f"data/{write}")
        )
        return write

    def _commit(
        self,
        write: str,
        notes: dict,
        cleared=frozenset(),
        absorbed=frozenset(),
        retired=(),
    ) -> None:
        written = self._written_partitions(write)
        snapshot = None if self._pinned_version is None else self.partitions
        while True:
            version = self._latest_version()
            manifest = self._state(version)
            current = manifest["partitions"]
            if snapshot is not None and any(
                snapshot.get(value) != current.get(value)
                for value in {*written, *cleared}
            ):
                raise _WriteConflictError
            retained = [
                (value, name)
                for value, writes in current.items()
                if value not in cleared
                for name in writes
            ]
            entries = [entry for entry in retained if entry not in absorbed] + [
                (value, write) for value in written
            ]
            folders, manifest["partitions"] = {
                self._folder(name, value) for value, name in entries
            }, {}
            for value, name in entries:
                manifest["partitions"].setdefault(value, []).append(name)
            manifest["retired"] = [
                file
                for file in (*manifest["retired"], *retired)
                if file.rpartition("/")[0] in folders
            ]
            manifest["notes"] |= {
                key: note() if callable(note) else note for key, note in notes.items()
            }
            with suppress(FileExistsError):
                return self._root.publish_text(
                    _version_file_path(version + 1),
                    json.dumps(manifest, sort_keys=True),
                )

    def _scan(
        self,
        partitions: Mapping[str, Iterable[str]],
        retired: list[str],
        with_file: bool = False,
    ) -> DataFrame:
        folders = [
            self._folder(write, value)
            for value, writes in partitions.items()
            for write in writes
        ]
        schema = (
            StructType([*self.schema]).add("file", "string")
            if with_file
            else self.schema
        )
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).filter(lit(False))
        base_path = self._root.path_of("data")
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("write", "string")
        ).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        file_path = substring_index("_metadata.file_path", "/data/", -1)
        df = df.filter(~file_path.isin(retired)) if retired else df
        return (df.withColumn("file", file_path) if with_file else df).to(schema)

    def _state(self, version: int) -> dict:
        defaults = {
            "schema": self._ddl,
            "partition_by": self.partition_by,
            "partitions": {},
            "retired": [],
            "notes": {},
        }
        return defaults | (
            json.loads(self._root.read_text(_version_file_path(version)))
            if version
            else {}
        )

    def _written_partitions(self, write: str) -> list[str]:
        return (
            self._root.partition_values(f"data/{write}", self.partition_by)
            if self.partition_by
            else [_UNPARTITIONED_KEY]
        )

    def _folder(self, write: str, partition_value: str) -> str:
        return (
            f"{write}/{self.partition_by}={partition_value}"
            if self.partition_by
            else write
        )


def _parse_compaction_tier(write: str) -> int:
    return int(write.removeprefix("write=").rpartition("-")[0] or 0)


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"
