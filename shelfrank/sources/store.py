"""Versioned job output: Parquet tables that are committed together atomically.

Every commit writes to a new version directory and creates that directory's manifest last::

    <location>/v000002/<table>/part-*.parquet
    <location>/v000002/manifest.json

Readers use the latest manifest, so an interrupted job never exposes partial writes, and a rerun
replaces the output while active readers finish on the previous version. Nothing is ever deleted.
Only one job may write to a location at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.concurrency import map_concurrently
from shelfrank.operators.frames import union_with_label
from shelfrank.operators.ranking import top_k_per_group
from shelfrank.sources import files
from shelfrank.sources.scratch import stage, write_parquet

_MANIFEST = "manifest.json"
# Every version is retained on disk, which justifies stronger compression than Spark's default.
_CODEC = "zstd"
_VERSION_FOLDER = re.compile(r"v(\d{6,})")
# Compact this many upserts into one to keep reads cheap. The full table is rewritten only once
# the upserted rows reach the threshold, given as a fraction of the base row count.
_UPSERTS_PER_REWRITE = 16
_COMPACTION_THRESHOLD = 0.25


class MissingOutputError(FileNotFoundError):
    """Raised when a location has no committed output of the expected kind."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. `measures` are aggregates to record during the write."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    measures: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert `rows` by non-null `key`. Only these rows are written; they are merged on read."""

    rows: DataFrame
    key: Sequence[str]


TableChange = Replace | Append | Upsert


@dataclass
class _TableEntry:
    schema: dict[str, Any]
    folders: list[str]
    measured: dict[str, Any] = field(default_factory=dict)
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    base_rows: int = 0
    upserted_rows: int = 0


class TableStore:
    """A snapshot of a location at the time it was opened, plus commits made by this instance."""

    def __init__(
        self, spark: SparkSession, location: str, version: str | None = None
    ) -> None:
        """Open the given `version`, or the latest committed version by default."""
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.version: str | None = None
        self.commit_id: str | None = None
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableEntry] = {}
        self._draft: str | None = None
        self._drafted: dict[str, _TableEntry] = {}

        versions = self._version_numbers()
        self._last_number = max(versions.values(), default=0)
        for name in (
            [version] if version else sorted(versions, key=versions.get, reverse=True)
        ):
            manifest_path = f"{self.location}/{name}/{_MANIFEST}"
            if files.exists(spark, manifest_path):
                self._adopt(name, json.loads(files.read_text(spark, manifest_path)))
                break

    def _version_numbers(self) -> dict[str, int]:
        matches = map(
            _VERSION_FOLDER.fullmatch, files.list_directory(self.spark, self.location)
        )
        return {match[0]: int(match[1]) for match in matches if match}

    def _adopt(self, version: str, manifest: Mapping[str, Any]) -> None:
        self.version, self.commit_id, self.notes = (
            version,
            manifest["commit_id"],
            manifest["notes"],
        )
        self._tables = {
            name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
        }

    @property
    def is_complete(self) -> bool:
        """Whether the store has a committed version."""
        return self.version is not None

    def was_made_from(self, inputs: Mapping[str, Any]) -> bool:
        """Return whether a committed output exists whose ``made_from`` note equals `inputs`."""
        return self.notes.get("made_from") == json.loads(json.dumps(inputs))

    def require(self, description: str) -> TableStore:
        """Return this store, or raise an error naming `description` if nothing is committed."""
        if not self.is_complete:
            raise MissingOutputError(f"No complete {description} at {self.location}")
        return self

    @property
    def table_names(self) -> list[str]:
        """The names of the committed tables."""
        return list(self._tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def path(self, name: str) -> str:
        """Return the path of the table or file `name` in the current version directory."""
        return f"{self.require(name).location}/{self.version}/{name}"

    @property
    def next_version(self) -> str:
        """The version name of the next commit."""
        if self._draft is None:
            self._last_number += 1
            self._draft = f"v{self._last_number:06d}"
        return self._draft

    def draft_path(self, name: str) -> str:
        """Return the write path for a file or directory that the next commit publishes as `name`."""
        return f"{self.location}/{self.next_version}/{name}"

    def draft(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table ahead of the next commit and read it back for deriving other tables."""
        self._drafted[table] = self._write(table, Replace(rows))
        return self._current(self._drafted[table])

    def expired_folders(self, pinned_versions: Iterable[str] = ()) -> list[str]:
        """List older version directories not referenced by this version or `pinned_versions`."""
        referenced_versions = set()
        for store in [
            self,
            *(
                TableStore(self.spark, self.location, version)
                for version in pinned_versions
            ),
        ]:
            data_dirs = (
                path
                for entry in store._tables.values()
                for path in entry.folders + entry.upserts
            )
            referenced_versions |= {
                store.version,
                *(path.split("/")[0] for path in data_dirs),
            }
        versions = self._version_numbers()
        older_versions = {
            name for name in versions if versions[name] < versions.get(self.version, 0)
        }
        return [
            f"{self.location}/{name}"
            for name in sorted(older_versions - referenced_versions, key=versions.get)
        ]

    def measured(self, table: str) -> dict[str, Any]:
        """Return ``row_count`` and the other metrics from the table's most recent write."""
        return self._entry(table).measured

    def rows_written(self, table: str) -> int:
        """Return the row count of the table's most recent write."""
        return self.measured(table)["row_count"]

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self._current(self._entry(table))

    def read_settled(self, table: str) -> DataFrame:
        """Read a table for repeated scans, materializing the upsert merge to avoid a join per scan."""
        df = self.read(table)
        return stage(df).rows if self._entry(table).upserts else df

    def _current(self, entry: _TableEntry) -> DataFrame:
        base_df = self._scan(entry, *entry.folders)
        if not entry.upserts:
            return base_df
        upserts_df = union_with_label(
            "_age", dict(enumerate(self._scan(entry, f) for f in entry.upserts[::-1]))
        )
        latest_df = top_k_per_group(upserts_df, entry.key, ["_age"], 1, "_rank").select(
            *base_df.columns
        )
        return latest_df.unionByName(base_df.join(upserts_df, entry.key, "left_anti"))

    def last_written(self, table: str) -> DataFrame:
        """Read only the rows from the table's most recent write."""
        entry = self._entry(table)
        return self._scan(entry, max(entry.folders + entry.upserts))

    def _scan(self, entry: _TableEntry, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry.schema))
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def publish(
        self, notes: Mapping[str, Any] | None = None, /, **tables: Replace
    ) -> TableStore:
        """Replace the entire contents of the store with `tables` and `notes`."""
        return self._commit(notes or {}, tables, kept={})

    def publish_keeping(
        self, kept: Iterable[str], notes: Mapping[str, Any], /, **tables: Replace
    ) -> TableStore:
        """Like `publish`, but retain the `kept` tables without copying their data."""
        return self._commit(
            notes, tables, kept={name: self._entry(name) for name in kept}
        )

    def commit(
        self, notes: Mapping[str, Any] | None = None, /, **changes: TableChange
    ) -> TableStore:
        """Atomically apply one change per named table and merge `notes` into the existing notes."""
        return self._commit({**self.notes, **(notes or {})}, changes, kept=self._tables)

    def _commit(
        self,
        notes: Mapping[str, Any],
        changes: Mapping[str, TableChange],
        kept: dict[str, _TableEntry],
    ) -> TableStore:
        try:
            manifest_path = self.draft_path(_MANIFEST)
            new_entries = map_concurrently(
                self.spark, lambda item: self._write(*item), changes.items()
            )
            tables = {
                **kept,
                **self._drafted,
                **dict(zip(changes, new_entries, strict=True)),
            }
            manifest = {
                "commit_id": uuid.uuid4().hex,
                "notes": notes,
                "tables": {name: asdict(entry) for name, entry in tables.items()},
            }
            manifest_json = json.dumps(manifest, indent=1)
            files.create_text(self.spark, manifest_path, manifest_json)
            self._adopt(self._draft, json.loads(manifest_json))
        finally:
            self._draft, self._drafted = None, {}
        return self

    def _entry(self, table: str) -> _TableEntry:
        if table not in self._tables:
            raise MissingOutputError(f"No complete table '{table}' at {self.location}")
        return self._tables[table]

    def _write(self, table: str, change: TableChange) -> _TableEntry:
        folder = f"{self.next_version}/{table}"
        path = self.draft_path(table)
        if isinstance(change, Replace):
            metrics = write_parquet(
                change.rows, path, change.partition_by, _CODEC, **change.measures
            )
            schema = change.rows.schema.jsonValue()
            return _TableEntry(
                schema, [folder], metrics, base_rows=metrics["row_count"]
            )
        if table not in self._tables:
            return self._write(table, Replace(change.rows))

        entry = self._tables[table]
        stored_schema = StructType.fromJson(entry.schema)
        df = change.rows.select(*stored_schema.names)
        if df.schema.simpleString() != stored_schema.simpleString():
            raise ValueError(f"Table '{table}' holds {stored_schema.simpleString()}")
        if isinstance(change, Append):
            metrics = write_parquet(df, path, (), _CODEC)
            row_count = entry.base_rows + metrics["row_count"]
            return replace(
                entry,
                folders=[*entry.folders, folder],
                measured=metrics,
                base_rows=row_count,
            )

        entry = replace(entry, key=list(change.key))
        if len(entry.upserts) >= _UPSERTS_PER_REWRITE:
            needs_full_compaction = (
                entry.upserted_rows >= _COMPACTION_THRESHOLD * entry.base_rows
            )
            entry_to_compact = (
                entry
                if needs_full_compaction
                else replace(entry, folders=entry.upserts[:1])
            )
            df = df.unionByName(
                self._current(entry_to_compact).join(df, entry.key, "left_anti")
            )
            if needs_full_compaction:
                return self._write(table, Replace(df))
            entry = replace(entry, upserts=[], upserted_rows=0)
        metrics = write_parquet(df, path, (), _CODEC)
        row_count = entry.upserted_rows + metrics["row_count"]
        return replace(
            entry,
            upserts=[*entry.upserts, folder],
            measured=metrics,
            upserted_rows=row_count,
        )
