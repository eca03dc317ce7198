"""Output tables with atomic writes, so an interrupted or retried job never exposes partial data.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new folder,
and a small versioned commit file, written last, lists the folders that make up the table::

    predictions/write=00000002-5f1c9a3e/partition=prod_1/part-*.parquet
    predictions/_commits/00000002.json

Readers use the latest commit, so they see a write entirely or not at all. Concurrent writers are not supported.
Superseded folders are not deleted; ``Table.unused_folders`` lists them for external cleanup.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorewarden.errors import ContractError
from scorewarden.functions.documents import has_non_finite
from scorewarden.functions.expressions import aliased_columns
from scorewarden.operators.joins import lookup_join
from scorewarden.session import create_local_df
from scorewarden.sources.storage import Location

WRITES_BEFORE_COMPACTION = 64
# Other partition values are hashed: file systems limit name length and differ in how they handle case and Unicode.
_PLAIN_NAME = r"[a-z0-9][a-z0-9_]{0,39}"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "lineSep": "\n"},
    "text": {"lineSep": "\n"},
}


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``notes`` holds metadata that must be updated atomically with the data."""

    version: int = 0
    schema: dict[str, Any] | None = None
    folders: Sequence[str] = ()
    last_load: int = -1
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        return sorted({folder.split("/")[0] for folder in self.folders})


class Table:
    """A versioned table stored under a single folder.

    With ``partition_by``, each value of that column gets its own folder. With ``keys``, later writes
    supersede earlier rows with the same key (merge-on-read), so an upsert writes only the changed rows.
    """

    def __init__(
        self,
        location: Location,
        file_format: str = "parquet",
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.location = location
        self.file_format = file_format
        self.partition_by = partition_by
        self.keys = list(keys)

    def current(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a binary search avoids listing them all."""

        def is_missing(version: int) -> bool:
            return not self._record(version).exists()

        upper_bound = next(1 << power for power in count() if is_missing(1 << power))
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return Commit(**self._record(version).read_json()) if version else Commit()

    def exists(self) -> bool:
        return self._record(1).exists()

    def has_partition(self, value: object) -> bool:
        """Return whether the latest commit includes this partition and its files exist."""
        folders = _prune_partitions(self.current(), {_partition_name(value)}).folders
        return bool(folders) and all(
            (self.location / folder).size() for folder in folders
        )

    def read(
        self, commit: Commit | None = None, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the table as of ``commit`` (default: latest). If ``partitions`` is given, scan only those."""
        commit = commit or self.current()
        if partitions is not None:
            commit = _prune_partitions(commit, set(map(_partition_name, partitions)))
        if commit.schema is None:
            raise ContractError(f"no table has been written at {self.location}")
        spark = self.location.spark
        schema = StructType.fromJson(commit.schema)
        if not commit.folders:
            return create_local_df(spark, [], schema)
        df = (
            spark.read.format(self.file_format)
            .schema(StructType(list(schema)).add("write", "string"))
            .options(basePath=self.location.uri, **_FORMAT_OPTIONS[self.file_format])
            .load([(self.location / folder).uri for folder in commit.folders])
        )
        if self.keys and len(commit.writes) > 1:
            updates_df = df.filter(f"concat('write=', write) > '{commit.writes[0]}'")
            latest_writes_df = updates_df.groupBy(*self.keys).agg(
                *aliased_columns(newest_write="max(write)")
            )
            df = lookup_join(df, latest_writes_df, self.keys, "left").filter(
                "write = coalesce(newest_write, write)"
            )
        return df.select(*schema.names)

    def prepare(self, rows: DataFrame, parent: Commit | None = None) -> Commit:
        """Stage rows in a new folder. The returned commit can be checked with ``read`` before it is published."""
        parent = parent or self.current()
        write_folder = f"write={parent.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        writer = (
            self._encoded(rows)
            .write.format(self.file_format)
            .options(**_FORMAT_OPTIONS[self.file_format])
        )
        writer.save(
            (self.location / write_folder).uri,
            partitionBy="partition" if self.partition_by else None,
        )
        folders = [write_folder]
        if self.partition_by:
            names = (self.location / write_folder).names()
            folders = [
                f"{write_folder}/{name}"
                for name in names
                if name.startswith("partition=")
            ]
        return Commit(
            parent.version + 1,
            rows.schema.jsonValue(),
            folders,
            parent.last_load,
            parent.notes,
        )

    def publish(self, commit: Commit) -> Table:
        self._record(commit.version).create_json(asdict(commit))
        return self

    def replace(self, rows: DataFrame) -> Table:
        """Atomically overwrite the table with ``rows``."""
        return self.publish(self.prepare(rows))

    def replace_partitions(
        self, staged: Commit, values: Collection, notes: dict | None = None
    ) -> Table:
        """Overwrite the given partitions with a staged commit, leaving the others unchanged."""
        return self._swap(staged, set(map(_partition_name, values)), notes)

    def append(self, rows: DataFrame, load_id: int | None = None) -> Table:
        """Append rows. Load IDs must increase; a load that is already committed is skipped.

        Partitions that accumulate too many writes are compacted, so reads don't slow down as loads are added.
        """
        parent = self.current()
        if load_id is not None and load_id <= parent.last_load:
            return self
        staged = self.prepare(rows, parent)
        last_load = parent.last_load if load_id is None else load_id
        commit = replace(
            staged, folders=[*parent.folders, *staged.folders], last_load=last_load
        )
        self.publish(commit)
        write_counts = Counter(map(_parse_partition_name, commit.folders))
        if to_compact := {
            name
            for name in write_counts
            if write_counts[name] > WRITES_BEFORE_COMPACTION
        }:
            compacted_df = self.read(_prune_partitions(commit, to_compact)).hint(
                "rebalance", self.partition_by
            )
            self._swap(self.prepare(compacted_df), to_compact)
        return self

    def upsert(self, rows: DataFrame) -> Table:
        """Insert rows with new keys and replace rows with existing keys. The operation is idempotent."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        self.append(rows)
        return (
            self.compact()
            if len(self.current().writes) > WRITES_BEFORE_COMPACTION
            else self
        )

    def compact(self) -> Table:
        """Rewrite the current rows in a single write, so that readers open fewer files."""
        return self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write folders, which are safe to delete while no job is using the table."""
        active_writes = set(self.current().writes)
        writes = (name for name in self.location.names() if name.startswith("write="))
        return [
            (self.location / name).uri for name in writes if name not in active_writes
        ]

    def _swap(
        self, staged: Commit, names: set[str], notes: dict | None = None
    ) -> Table:
        parent = self.current()
        folders = [
            *(
                folder
                for folder in parent.folders
                if _parse_partition_name(folder) not in names
            ),
            *staged.folders,
        ]
        notes = parent.notes if notes is None else notes
        return self.publish(
            Commit(parent.version + 1, staged.schema, folders, parent.last_load, notes)
        )

    def _record(self, version: int) -> Location:
        return self.location / f"_commits/{version:08d}.json"

    def _encoded(self, rows: DataFrame) -> DataFrame:
        if self.file_format == "json":
            non_finite_expr = has_non_finite(
                f"struct({', '.join(rows.columns)})", rows.schema
            )
            rows = rows.filter(
                f"IF({non_finite_expr}, raise_error('strict JSON has no NaN or infinity'), true)"
            )
            rows = rows.select(*sorted(rows.columns))
        if self.partition_by:
            value = f"string({self.partition_by})"
            folder_name = (
                rf"IF({value} RLIKE r'\A{_PLAIN_NAME}\z', {value}, sha2({value}, 256))"
            )
            rows = rows.select("*", *aliased_columns(partition=folder_name))
        return rows


def _partition_name(value: object) -> str:
    return (
        str(value)
        if re.fullmatch(_PLAIN_NAME, str(value))
        else hashlib.sha256(str(value).encode()).hexdigest()
    )


def _parse_partition_name(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _prune_partitions(commit: Commit, names: set[str]) -> Commit:
    return replace(
        commit,
        folders=[
            folder
            for folder in commit.folders
            if _parse_partition_name(folder) in names
        ],
    )
