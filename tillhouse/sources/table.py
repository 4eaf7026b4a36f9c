"""Versioned Parquet tables with atomic commits.

Spark's `overwrite` mode deletes a directory's contents before writing, so a failed job loses the table. Instead, each
write goes to a new directory under `data/` and is committed by a numbered manifest under `versions/` that lists the
table's paths. Readers use the latest manifest, so they always see a complete snapshot and never the partial output of
a failed job. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.functions.scatter import deterministic_salt
from tillhouse.schemas import TableSpec, cast_to_schema
from tillhouse.sources.filesystem import StorageDirectory, normalize_path
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.views import build_parquet_query

# Write-audit-publish hook: validates the staged rows and raises to abort the commit.
Audit = Callable[[DataFrame], None]


class TableNotFoundError(LookupError):
    """Raised when a table has no published version."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because another writer committed first."""


@dataclass(frozen=True)
class TableVersion:
    """The directories and files in a table snapshot. Version 0 means the table does not exist yet."""

    number: int
    paths: tuple[str, ...]


class Table:
    """Per-run handle to the warehouse table stored under `root`. Calls `on_publish` after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        on_publish: Callable = lambda table: None,
    ):
        self._on_publish = on_publish
        self.spark = spark
        self.root = root
        self.spec = spec
        self._data = StorageDirectory(spark, f"{root}/data")
        self._versions = StorageDirectory(spark, f"{root}/versions")
        version_numbers = (
            int(name.removesuffix(".json"))
            for name in self._versions.names()
            if name.endswith(".json")
        )
        self._newest_seen = self._version(max(version_numbers, default=0))

    def current(self) -> TableVersion:
        """Return the latest published version."""
        while self._versions.has(
            _format_version_filename(self._newest_seen.number + 1)
        ):
            self._newest_seen = self._version(self._newest_seen.number + 1)
        return self._newest_seen

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame stays pinned to this version while the next one is published."""
        if not self.exists():
            raise TableNotFoundError(
                f"{self.spec.name} has not been published under {self.root}"
            )
        return self.read_or_empty()

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist yet."""
        return self.read_paths(self.current().paths)

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Read the given directories or files using the table's schema."""
        if not paths:
            return create_literal_df(self.spark, [], self.spec.schema)
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(*paths)
            .select(*self.spec.schema.names)
        )

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot that any Spark session can run."""
        return build_parquet_query(
            self.spec.schema, self._data.path, self.current().paths
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read_or_empty())

    def adopt(self, path: str) -> None:
        """Register an existing Parquet file or directory as the table's data, without ever copying or modifying it."""
        self._publish(self.current(), [StorageDirectory(self.spark, path).path])

    def replace(
        self,
        df: DataFrame,
        audit: Audit | None = None,
        observation: Observation | None = None,
    ) -> None:
        """Atomically overwrite the table once `df` is written and passes `audit`, and expire the superseded data.

        If given, `observation` collects a `row_count` metric during the write.
        """
        base_version = self.current()
        df = self._clustered(df)
        # Observe after the shuffle, because range partitioning makes an extra pass over its input to sample bounds.
        staged_dir = self._write(
            df.observe(observation, count("*").alias("row_count"))
            if observation
            else df
        )
        if audit:
            audit(self.read_paths([staged_dir]))
        self._publish(base_version, [staged_dir])

    def append(self, df: DataFrame) -> None:
        """Atomically append `df`, without rewriting existing rows or deduplicating against them."""
        base_version = self.current()
        self._publish(
            base_version, [*base_version.paths, self._write(self._clustered(df))]
        )

    def rewrite_files(
        self,
        base_version: TableVersion,
        files: Collection[str],
        *,
        added: DataFrame,
        copied: DataFrame | None = None,
    ) -> None:
        """Replace the given `files` of `base_version`, which must still be the latest version.

        The new files hold the `added` rows plus any rows `copied` from the old files. Copied rows are already
        clustered, so they skip the shuffle.
        """
        affected_paths = {path for file in files for path in _get_path_prefixes(file)}
        affected_df = self.read_paths(
            [path for path in base_version.paths if path in affected_paths]
        )
        retained_files = sorted(
            {normalize_path(file) for file in affected_df.inputFiles()} - affected_paths
        )
        unaffected_paths = [
            path for path in base_version.paths if path not in affected_paths
        ]
        output_df = (
            self._clustered(added)
            if copied is None
            else copied.unionByName(self._clustered(added))
        )
        self._publish(
            base_version, [*unaffected_paths, *retained_files, self._write(output_df)]
        )

    def retired(self) -> list[str]:
        """List directories that readers no longer need: expired snapshot data and orphaned output of failed jobs.

        A run only deletes directories that it wrote itself, so those from other runs are listed here for external
        cleanup. Call this only while no job is writing to the table, or its uncommitted directory is listed too.
        """
        latest_version = self.current()
        referenced_dirs = self._folders_of(
            latest_version, self._version(max(latest_version.number - 1, 0))
        )
        return sorted(
            {f"{self._data.path}/{name}" for name in self._data.names()}
            - referenced_dirs
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition by the sort key to enable data skipping. Salting spreads a hot key across several files."""
        df = cast_to_schema(df, self.spec.schema)
        return (
            df.repartitionByRange(*self.spec.sort_key, deterministic_salt(df))
            if self.spec.sort_key
            else df
        )

    def _write(self, df: DataFrame) -> str:
        """Stage `df` in a new directory that is not yet visible to readers, and return its path."""
        staged_dir = self._data.new_subfolder()
        sorted_df = (
            df.sortWithinPartitions(*self.spec.sort_key) if self.spec.sort_key else df
        )
        sorted_df.write.parquet(staged_dir, partitionBy=self.spec.partition_by)
        return staged_dir

    def _publish(self, base_version: TableVersion, paths: Sequence[str]) -> None:
        if self.spec.partition_by and len(paths) > 1:
            raise ValueError(
                f"{self.spec.name} is divided into folders and can only be replaced as a whole"
            )
        # Store the table's own paths as relative paths, so that the warehouse can be relocated.
        entries = [path.removeprefix(f"{self._data.path}/") for path in paths]
        try:
            self._versions.create_text(
                _format_version_filename(base_version.number + 1),
                json.dumps({"paths": entries}),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed while this job was writing to it"
            ) from error
        self._newest_seen = TableVersion(base_version.number + 1, tuple(paths))
        self._on_publish(self)
        # Retain the previous version until the next commit, so that in-flight reads can finish.
        self._data.discard_made(keep=self._folders_of(self._newest_seen, base_version))

    def _version(self, number: int) -> TableVersion:
        entries = (
            json.loads(self._versions.read_text(_format_version_filename(number)))[
                "paths"
            ]
            if number
            else []
        )
        return TableVersion(
            number,
            tuple(
                entry if "://" in entry else f"{self._data.path}/{entry}"
                for entry in entries
            ),
        )

    def _folders_of(self, *versions: TableVersion) -> frozenset[str]:
        prefix = f"{self._data.path}/"
        relative_paths = (
            path.removeprefix(prefix)
            for version in versions
            for path in version.paths
            if path.startswith(prefix)
        )
        return frozenset(prefix + path.partition("/")[0] for path in relative_paths)


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _get_path_prefixes(path: str) -> list[str]:
    return list(accumulate(path.split("/"), lambda parent, name: f"{parent}/{name}"))
