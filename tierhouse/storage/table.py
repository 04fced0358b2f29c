"""A versioned Parquet table with atomic commits and merge-on-read upserts.

Spark writes each load to a new directory. A small JSON manifest per version lists the directories that make up the
table, and readers use the latest manifest. Failed or interrupted writes are never committed, and old versions stay
readable. An upsert does not modify existing files: it adds a directory of change records, which
`changes.get_current_rows` applies at read time and `compact` merges into the base data.

Threads within one application may append to a table concurrently. All other writes must be serialised.
"""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from itertools import groupby
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.columns import Expr, quoted
from tierhouse.operators.schema import conform_to_schema, create_empty_df, union_all
from tierhouse.storage.changes import CHANGE, REMOVED, get_current_rows
from tierhouse.storage.folder import Folder
from tierhouse.storage.layout import in_ranges

Check = Callable[[DataFrame], None]

_COMMIT_LOCK = threading.Lock()


class BatchId(NamedTuple):
    """Idempotency key for one batch from one writer. A table skips batches it has already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot. Version 0 is the state before the first write.

    The table's own `paths` are relative to its root, so it can be moved. Paths shared by a clone are absolute.
    If the table has `keys`, the directories from index `first_change` onwards contain change records.
    """

    number: int = 0
    stamp: str = ""
    operation: str = ""
    schema: dict = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    order_by: list[str] = field(default_factory=list)
    first_change: int = 1

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Table:
    """A handle to the versioned table at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._log = Folder(spark, f"{self.path}/_versions")
        self._newest_seen = TableVersion()

    def latest(self) -> TableVersion:
        version = self._newest_seen
        if not version.number and (file_names := self._log.names("*.json")):
            version = self._load(file_names[-1])
        while self._log.has(file_name := _log_file_name(version.number + 1)):
            version = self._load(file_name)
        self._newest_seen = version
        return version

    def versions(self) -> list[TableVersion]:
        return [self._load(file_name) for file_name in self._log.names("*.json")]

    def version_at(self, as_of: datetime) -> int:
        """Return the latest version number with a timestamp at or before `as_of`, a naive UTC datetime."""
        for version in map(self._load, reversed(self._log.names("*.json"))):
            if datetime.fromisoformat(version.stamp) <= as_of:
                return version.number
        raise LookupError(f"{self.path} has no version as of {as_of}")

    def exists(self) -> bool:
        return self.latest().number > 0

    def has_taken(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.latest().last_batches.get(batch.writer, -1) >= batch.number
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the snapshot at `version`, by default the latest. Later writes do not affect the returned DataFrame."""
        snapshot = (
            self.latest() if version is None else self._load(_log_file_name(version))
        )
        if not snapshot.number:
            raise LookupError(f"{self.path} has not been written yet")
        if not snapshot.keys:
            return self._scan(snapshot.columns(), snapshot.paths, snapshot.partition_by)
        read_schema = snapshot.columns().add(CHANGE, "long").add(REMOVED, "boolean")
        base_paths = snapshot.paths[: snapshot.first_change]
        change_paths = snapshot.paths[snapshot.first_change :]
        changes_df = (
            self._scan(read_schema, change_paths, snapshot.partition_by)
            if change_paths
            else None
        )
        return get_current_rows(
            self._scan(read_schema, base_paths, snapshot.partition_by),
            changes_df,
            snapshot.keys,
            snapshot.order_by,
        )

    def written_since(self, version: int = 0) -> DataFrame:
        """Read the directories added after `version` without merging changes, so superseded rows are included."""
        current = self.latest()
        known_paths = set(self._load(_log_file_name(version)).paths if version else ())
        return self._scan(
            current.columns(),
            [path for path in current.paths if path not in known_paths],
            current.partition_by,
        )

    def create(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._commit("create", table_schema, [], partition_by=list(partition_by))
        return self

    def overwrite(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        stamp: datetime | None = None,
    ) -> DataFrame:
        """Overwrite the table and read it back. `check` validates the staged data and may raise to abort the commit."""
        reset_fields = {
            "paths": [],
            "partition_by": list(partition_by),
            "keys": [],
            "order_by": [],
        }
        self._commit(
            "overwrite",
            df.schema,
            [self._stage(df, partition_by, check)],
            stamp=stamp,
            **reset_fields,
        )
        return self.read()

    def append(
        self,
        df: DataFrame,
        *,
        batch: BatchId | None = None,
        check: Check | None = None,
        add_columns: bool = False,
    ) -> None:
        """Append `df`, matching columns by name. Missing columns are null; new columns require `add_columns`."""
        if self.has_taken(batch):
            return
        current = self.latest()
        if current.keys:
            raise ValueError(f"{self.path} is changed by its keys {current.keys}")
        if current.number:
            table_schema = current.columns()
            new_fields = [
                column for column in df.schema if column.name not in table_schema.names
            ]
            if new_fields and not add_columns:
                raise ValueError(
                    f"{self.path} has no columns {[column.name for column in new_fields]}"
                )
            df = conform_to_schema(df, StructType(table_schema.fields + new_fields))
        self._commit(
            "append",
            df.schema,
            [self._stage(df, current.partition_by, check)],
            batch=batch,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        order_by: Sequence[str] = (),
        removed: DataFrame | None = None,
        batch: BatchId | None = None,
    ) -> None:
        """Upsert `df`, replacing all existing rows with matching `keys` (null-safe). No existing data is read.

        Keys in `removed`, and keys of rows where `_removed` is true, are deleted. With `order_by`, `df` must have one
        row per key, which replaces the existing row unless the incoming row is lower in that ordering.
        """
        if self.has_taken(batch):
            return
        current = self.create(df.schema).latest()
        merge_config = {"keys": list(keys), "order_by": list(order_by)}
        if current.keys and replace(current, **merge_config) != current:
            raise ValueError(
                f"{self.path} is changed by its keys {current.keys} in the order {current.order_by}"
            )
        changes_df = conform_to_schema(df, current.columns().add(REMOVED, "boolean"))
        if removed is not None:
            changes_df = changes_df.union(
                conform_to_schema(
                    removed.select(*keys, F.lit(True).alias(REMOVED)), changes_df.schema
                )
            )
        staged_path = self._stage(
            changes_df.withColumn(CHANGE, F.lit(current.number + 1).cast("long")),
            current.partition_by,
        )
        first_change = (
            current.first_change if current.keys else max(len(current.paths), 1)
        )
        self._commit(
            "upsert",
            current.columns(),
            [staged_path],
            batch=batch,
            first_change=first_change,
            **merge_config,
        )

    def replace_days(self, date_column: str, condition: Expr, df: DataFrame) -> None:
        """Overwrite the dates matching `condition`, a predicate on `date_column`, with the matching rows of `df`."""
        existing_dates_df = (
            self.read().filter(condition).select(date_column).distinct()
            if self.exists()
            else None
        )
        self.upsert(df.filter(condition), [date_column], removed=existing_dates_df)

    def compact(
        self, files: int | None = None, cluster_by: Sequence[str] = ()
    ) -> DataFrame:
        """Rewrite the current rows into one directory of well-sized files, leaving no changes to merge on read."""
        current = self.latest()
        df = self.read(current.number)
        if files or cluster_by:
            df = in_ranges(df, [*current.partition_by, *cluster_by], files)
        else:
            df = df.hint("rebalance", *current.partition_by)
        staged_path = self._stage(df, current.partition_by)
        self._commit(
            "compact",
            df.schema,
            [staged_path],
            only_after=current,
            paths=[],
            first_change=1,
        )
        return self.read()

    def clone(self, path: str) -> "Table":
        """Create a shallow clone of the latest version at `path`, sharing data files instead of copying them."""
        clone = Table(self.spark, path)
        version = self.latest()
        if clone.exists():
            raise FileExistsError(path)
        clone._save(
            replace(
                version, operation="clone", paths=self._folder.absolute(version.paths)
            )
        )
        return clone

    def discard_superseded(self) -> list[str]:
        """Vacuum the directories written by this instance that the latest version no longer references.

        Versions that depend on them become unreadable. Unreferenced directories from other writers or earlier runs are
        never deleted; their paths are returned for their owner to remove.
        """
        unreferenced_paths = {
            f"data/{name}" for name in self._folder.names("data/*")
        }.difference(self.latest().paths)
        return self._folder.absolute(
            sorted(
                path
                for path in unreferenced_paths
                if not self._folder.remove_if_own(path)
            )
        )

    def _scan(
        self, schema: StructType, paths: Sequence[str], partition_by: Sequence[str]
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        if not partition_by:
            return self.spark.read.schema(schema).parquet(*self._folder.absolute(paths))
        # Load directories use Hive-style partition names, so partition discovery works across multiple loads.
        paths_by_parent = groupby(self._folder.absolute(paths), dirname)
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", parent)
            .parquet(*load_paths)
            for parent, load_paths in paths_by_parent
        ]
        return union_all(scans).select(*map(quoted, schema.names))

    def _stage(
        self, df: DataFrame, partition_by: Sequence[str], check: Check | None = None
    ) -> str:
        path = self._folder.new_subfolder("data/_load=x")
        df.write.parquet(f"{self.path}/{path}", partitionBy=list(partition_by) or None)
        if check:
            check(self._scan(df.schema, [path], partition_by))
        return path

    def _commit(
        self,
        operation: str,
        schema: StructType,
        added_paths: list[str],
        *,
        batch: BatchId | None = None,
        stamp: datetime | None = None,
        only_after: TableVersion | None = None,
        **overrides: list[str] | int,
    ) -> None:
        """Commit a new version based on the latest one, applying field `overrides` and appending `added_paths`."""
        with _COMMIT_LOCK:
            current = replace(self.latest(), **overrides)
            if only_after and only_after.number != current.number:
                raise RuntimeError(
                    f"{self.path} was written to during the {operation}; run that again"
                )
            self._save(
                replace(
                    current,
                    number=current.number + 1,
                    stamp=(stamp or datetime.now(UTC).replace(tzinfo=None)).isoformat(),
                    operation=operation,
                    schema=schema.toNullable().jsonValue(),
                    paths=current.paths + added_paths,
                    last_batches=current.last_batches
                    | ({batch.writer: batch.number} if batch else {}),
                )
            )

    def _load(self, file_name: str) -> TableVersion:
        return TableVersion(**json.loads(self._log.read(file_name)))

    def _save(self, version: TableVersion) -> None:
        self._log.create(_log_file_name(version.number), json.dumps(asdict(version)))
        self._newest_seen = version


def _log_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
