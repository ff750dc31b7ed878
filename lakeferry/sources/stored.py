"""Versioned tables with atomic writes, stored as plain numbered folders.

Every write goes to a new folder, `v<number>-<snapshot|delta|upsert>-<label>`, and is committed only once Spark
writes its `_SUCCESS` marker. A table consists of its latest committed snapshot and the committed changes after
it. Readers therefore never see a partial write, an interrupted job leaves the previous state intact, and nothing
is ever overwritten or deleted. A table supports only one writer at a time.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.filesystem import HadoopPath
from lakeferry.functions.columns import quote_identifier
from lakeferry.operators.compare import group_without_partial_agg

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(snapshot|delta|upsert)-(.+)")
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Flags deleted rows in an upsert. Its metadata lists the key columns, so any reader can apply the upsert.
_TOMBSTONE_COLUMN = "_removed"

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"v{self.number:08d}-{self.kind}-{self.label}"


@dataclass
class StoredTable:
    """A table handle for the run or micro-batch identified by `label`, which writes to it at most once."""

    spark: SparkSession
    path: str
    label: str
    _: KW_ONLY
    schema: StructType | str | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def replace(self, rows: DataFrame) -> Self:
        """Replace the table's contents with `rows`."""
        return self._write(rows, "snapshot")

    def append(self, rows: DataFrame) -> Self:
        """Append `rows` to the table."""
        return self._write(rows, "delta")

    def add_missing(self, rows: DataFrame) -> Self:
        """Append the `rows` that are not already in the table. Expects deduplicated input."""
        existing_rows = self.before()
        return self.append(
            rows if existing_rows is None else rows.subtract(existing_rows)
        )

    def read(self) -> DataFrame:
        """Read the current state of the table; later writes do not affect the returned DataFrame."""
        if (rows := self.current()) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        return rows

    def current(self) -> DataFrame | None:
        """Read the current state of the table, or return None if nothing has been committed."""
        versions = self.current_versions()
        return self._load(versions) if versions else None

    def keyed(self, key_columns: Sequence[str]) -> "KeyedTable":
        """Return this table as a `KeyedTable`, which supports upserts."""
        return KeyedTable(
            self.spark, self.path, self.label, schema=self.schema, key=key_columns
        )

    def before(self) -> DataFrame | None:
        """Read the table as it was before this label's write, or return None if it did not exist.

        Planning against this state keeps a job's decisions deterministic across restarts.
        """
        versions = self._versions()
        own_version = self._own_version(versions)
        prior_versions = self._visible(
            [
                v
                for v in versions
                if own_version is None or v.number < own_version.number
            ]
        )
        return self._load(prior_versions) if prior_versions else None

    def written(self) -> DataFrame:
        """Read only the rows written by this label, ignoring earlier and later versions."""
        own_version = self._own_version(self._versions())
        if own_version is None:
            raise FileNotFoundError(f"{self.label} has stored nothing in {self.path}")
        return self._load([own_version])

    def is_written(self) -> bool:
        """Check whether this label has committed its write."""
        return self._own_version(self._versions()) is not None

    def current_versions(self) -> list[Version]:
        """Return the versions that make up the current table, newest first."""
        return self._visible(self._versions())

    def superseded_folders(self) -> list[str]:
        """List the folders that predate the latest snapshot. Only older readers, restarts and backups need them."""
        min_current_version = min(
            (version.number for version in self.current_versions()), default=0
        )
        return [
            f"{self.path}/{version.folder}"
            for version in self._versions()
            if version.number < min_current_version
        ]

    @cached_property
    def _location(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _versions(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._location.names())
        )
        return sorted(
            (Version(int(match[1]), match[2], match[3]) for match in matches),
            reverse=True,
        )

    def _is_finished(self, version: Version) -> bool:
        return self._location.contains(f"{version.folder}/_SUCCESS")

    def _own_version(self, versions: list[Version]) -> Version | None:
        return next(
            (v for v in versions if v.label == self.label and self._is_finished(v)),
            None,
        )

    def _visible(self, versions: list[Version]) -> list[Version]:
        visible_versions = []
        for version in filter(self._is_finished, versions):
            visible_versions.append(version)
            if version.kind == "snapshot":
                break
        return visible_versions

    def _write(self, rows: DataFrame, kind: str) -> Self:
        if kind != "upsert":
            self.schema = self.schema or rows.schema
        versions = self._versions()
        if self._own_version(versions) is not None:
            _log.info("Skipped %s, which %s has already written", self.path, self.label)
            return self
        version = Version(versions[0].number + 1 if versions else 1, kind, self.label)
        writer = rows.write.format(self.file_format).options(**self.options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.option(_SUCCESS_MARKER_SETTING, "true").save(
            f"{self.path}/{version.folder}"
        )
        _log.info("Wrote %s/%s", self.path, version.folder)
        return self

    def _load(self, versions: list[Version]) -> DataFrame:
        """Merge the versions on read. Only upserts are deduplicated; other rows are anti-joined on the upserted keys."""
        upserts = [version for version in versions if version.kind == "upsert"]
        if not upserts:
            return self._scan(versions, self.schema)
        schema = self._upsert_schema(upserts[0])
        key_columns = schema[_TOMBSTONE_COLUMN].metadata["key"]
        changes = self._scan(upserts, schema)
        columns = list(map(quote_identifier, changes.drop(_TOMBSTONE_COLUMN).columns))
        if len(upserts) > 1:
            # Folder names sort by version number, so the greatest path holds the latest change.
            keyed_changes = changes.select(
                F.struct(*map(quote_identifier, key_columns)),
                F.struct("*"),
                "_metadata.file_path",
            )
            latest_changes = group_without_partial_agg(
                keyed_changes.toDF("key", "row", "path"), ["key"]
            ).agg(F.max_by("row", "path").alias("row"))
            changes = latest_changes.select("row.*")
        rows = changes.filter(~F.col(_TOMBSTONE_COLUMN)).select(*columns)
        if base_versions := [
            version for version in versions if version.kind != "upsert"
        ]:
            changed_keys = self._scan(upserts, schema).select(
                F.struct(*map(quote_identifier, key_columns)).alias(_TOMBSTONE_COLUMN)
            )
            base_rows = self._scan(base_versions, rows.schema)
            rows = base_rows.join(
                changed_keys,
                F.struct(*map(quote_identifier, key_columns))
                == F.col(_TOMBSTONE_COLUMN),
                "left_anti",
            ).union(rows)
        return rows

    def _upsert_schema(self, upsert: Version) -> StructType:
        return self._scan([upsert], None).schema

    def _scan(
        self, versions: list[Version], schema: StructType | str | None
    ) -> DataFrame:
        folders = [f"{self.path}/{version.folder}" for version in versions]
        return self.spark.read.load(
            folders, format=self.file_format, schema=schema, **self.options
        )


@dataclass(kw_only=True)
class KeyedTable(StoredTable):
    """A table with one row per `key`, suited to small changes to a large table: upserts write only the changed rows.

    The last write for each key wins. Once the table reaches `max_versions`, the next upsert compacts it into a
    snapshot. The table can also be read as a plain `StoredTable`.
    """

    key: Sequence[str]
    max_versions: int = 32

    def upsert(self, rows: DataFrame, remove: DataFrame | None = None) -> Self:
        """Insert or update `rows` and delete the keys in `remove` in a single commit."""
        changes = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if remove is not None:
            tombstones = remove.select(
                *map(quote_identifier, self.key), F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(self.current_versions()) >= self.max_versions and not self.is_written():
            StoredTable(self.spark, self.path, f"{self.label}.fold").replace(
                self.read()
            )
        return self._write(
            changes.withMetadata(_TOMBSTONE_COLUMN, {"key": list(self.key)}), "upsert"
        )

    def _upsert_schema(self, upsert: Version) -> StructType:
        """Return the upsert schema, using the declared DDL string if any to avoid a schema inference job per read."""
        if not isinstance(self.schema, str):
            return super()._upsert_schema(upsert)
        return StructType.fromDDL(self.schema).add(
            _TOMBSTONE_COLUMN, "boolean", metadata={"key": list(self.key)}
        )
