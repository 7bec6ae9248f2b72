"""Merge-on-read Parquet tables that support upserts without a full rewrite.

Each change is written to a new numbered folder and becomes visible only once Spark writes its
``_SUCCESS`` marker. An interrupted job therefore leaves the previous version readable, and the
cost of a write is proportional to the rows it changes.

Tables used for per-batch key lookups can be ``bucketed``: the first change and all snapshots are
partitioned by key hash, so a lookup scans only the buckets for its keys.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import check_safe_to_overwrite, escape_glob, find_paths
from vouchlens.operators.frames import conform_to_schema, empty_frame, union_by_name
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.sizing import shuffle_partitions
from vouchlens.schemas import Schema, to_ddl, quoted

_METADATA_SCHEMA = {"_version": "bigint", "_is_row": "boolean", "_replaces": "boolean"}
# Reads slow down as changes accumulate, so a table is compacted after this many.
_CHANGES_PER_SNAPSHOT = 64
# Use one bucket per shuffle partition, with this minimum. Folder names encode the bucket count.
_MIN_BUCKETS = 64
_BUCKET_PREFIX = "bucket_of_"


class VersionedTable:
    """A versioned table with a declared schema. Supports only one writer at a time.

    Every write takes an optional ``version``, which defaults to the next one. Writing an already
    committed version is a no-op, which makes micro-batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str] = (),
        bucketed: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._bucketed = bucketed

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using its stored schema and keys."""
        version = cls(spark, path, {}).latest_version()
        if version is None:
            raise FileNotFoundError(f"There is no versioned table at {path}.")
        latest_path = f"{escape_glob(path)}/change-{version}"
        stored_schema = spark.read.parquet(latest_path, recursiveFileLookup=True).schema
        fields = [
            field for field in stored_schema if field.name not in _METADATA_SCHEMA
        ]
        schema = {field.name: field.dataType.simpleString() for field in fields}
        return cls(spark, path, schema, **stored_schema["_version"].metadata)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        folders = self._folders(None)
        return int(folders[-1].partition("-")[2]) if folders else None

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows without modifying existing ones."""
        self._commit([self._entries(rows, is_row=True, replaces=False)], version)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert rows, replacing existing rows with the same keys. Expects one row per key."""
        self._commit([self._entries(rows, is_row=True, replaces=True)], version)

    def replace(
        self, keys: DataFrame, rows: DataFrame, version: int | None = None
    ) -> None:
        """Atomically delete all rows matching ``keys`` and insert ``rows``."""
        tombstones = self._entries(
            keys.select(*self._keys), is_row=False, replaces=True
        )
        self._commit(
            [tombstones, self._entries(rows, is_row=True, replaces=False)], version
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just ``before`` the given version."""
        folders = self._folders(before)
        return self._current(folders[:1], folders[1:])

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows from :meth:`read` that match ``keys``. Evaluates ``keys`` twice."""
        lookup_keys = conform_to_schema(
            keys, {name: self._schema[name] for name in self._keys}
        ).distinct()
        folders = self._folders(before)
        base_folders = [
            part
            for folder in folders[:1]
            for part in self._parts_holding(lookup_keys, folder)
        ]
        return self._current(base_folders, folders[1:]).join(
            lookup_keys, self._keys, "left_semi"
        )

    def compact(self) -> None:
        """Merge all changes into one snapshot so that reads can skip the superseded folders.

        Superseded folders are retained for in-flight readers. Expire them with the storage
        system's retention policy, but always keep the latest change.
        """
        version = self.latest_version()
        if version is not None and version not in self._complete("snapshot"):
            entries = self._entries(self.read(), is_row=True, replaces=False)
            self._write(entries, "snapshot", version, is_base=True)

    def _current(
        self, base_folders: Sequence[str], change_folders: Sequence[str]
    ) -> DataFrame:
        if not base_folders and not change_folders:
            return empty_frame(self._spark, self._schema)
        rows = self._scan([*base_folders, *change_folders]).filter("_is_row")
        if self._keys and change_folders:
            # Wrap the key in a struct to make the join null-safe.
            join_key = F.struct(*self._keys).alias("_key")
            replacements = (
                self._scan(change_folders).filter("_replaces").groupBy(join_key)
            )
            rows = lookup_join(
                rows.select("*", join_key),
                replacements.agg(F.max("_version").alias("_replaced_in")),
                ["_key"],
                spread_by=list(self._schema),
            ).filter("_replaced_in IS NULL OR _version >= _replaced_in")
        return rows.select(*map(quoted, self._schema))

    def _parts_holding(self, keys: DataFrame, folder: str) -> list[str]:
        """Return the bucket folders that ``keys`` hash to, or ``folder`` if it is not bucketed."""
        pattern = f"{escape_glob(self._path)}/{folder}/{_BUCKET_PREFIX}*"
        existing_buckets = {
            path.rpartition("/")[2] for path in find_paths(self._spark, pattern)
        }
        if not existing_buckets:
            return [folder]
        bucket_col = min(existing_buckets).partition("=")[0]
        bucket_ids = keys.select(
            self._bucket(int(bucket_col.removeprefix(_BUCKET_PREFIX)))
        ).distinct()
        required_buckets = {
            f"{bucket_col}={bucket_id}" for (bucket_id,) in bucket_ids.collect()
        }
        return [
            f"{folder}/{name}" for name in sorted(existing_buckets & required_buckets)
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), num_buckets)

    def _entries(self, rows: DataFrame, is_row: bool, replaces: bool) -> DataFrame:
        metadata_cols = {"_is_row": F.lit(is_row), "_replaces": F.lit(replaces)}
        projected = rows.select(*map(quoted, self._schema)) if is_row else rows
        return conform_to_schema(projected, self._schema).withColumns(metadata_cols)

    def _commit(self, entries: Sequence[DataFrame], version: int | None) -> None:
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        if version is None or version >= next_version:
            commit_version = next_version if version is None else version
            self._write(
                union_by_name(entries), "change", commit_version, is_base=latest is None
            )
        if len(self._folders(None)) > _CHANGES_PER_SNAPSHOT:
            self.compact()

    def _write(
        self, entries: DataFrame, kind: str, version: int, is_base: bool
    ) -> None:
        path = f"{self._path}/{kind}-{version}"
        check_safe_to_overwrite(self._spark, path)
        layout = {"keys": self._keys, "bucketed": self._bucketed}
        version_col = F.lit(version).cast("bigint").alias("_version", metadata=layout)
        partition_cols = []
        if is_base and self._bucketed:
            num_buckets = max(shuffle_partitions(entries), _MIN_BUCKETS)
            partition_cols = [f"{_BUCKET_PREFIX}{num_buckets}"]
            # A no-op entry ensures a file with the schema is written even if there are no rows.
            placeholder = self._entries(
                self._spark.range(1).select(), is_row=False, replaces=False
            )
            entries = union_by_name([entries, placeholder]).withColumn(
                partition_cols[0], self._bucket(num_buckets)
            )
            entries = entries.hint("rebalance", *partition_cols)
        writer = entries.select("*", version_col).write.partitionBy(*partition_cols)
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer_with_marker.parquet(path, mode="overwrite")

    def _complete(self, kind: str, after: int = -1) -> list[int]:
        pattern = (
            f"{escape_glob(self._path)}/{kind}-{_glob_greater_than(after)}/_SUCCESS"
        )
        markers = find_paths(self._spark, pattern)
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def _folders(self, before: int | None) -> list[str]:
        def filter_visible(versions: list[int]) -> list[int]:
            return [
                version for version in versions if before is None or version < before
            ]

        snapshot_version = max(filter_visible(self._complete("snapshot")), default=-1)
        changes = [
            f"change-{version}"
            for version in filter_visible(self._complete("change", snapshot_version))
        ]
        return (
            [f"snapshot-{snapshot_version}", *changes]
            if snapshot_version >= 0
            else changes
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl({**self._schema, **_METADATA_SCHEMA}))
        paths = (f"{escape_glob(self._path)}/{folder}" for folder in folders)
        return reader.parquet(*paths, recursiveFileLookup=True)


def _glob_greater_than(version: int) -> str:
    """Build a glob matching numbers above ``version``, to avoid listing older version folders."""
    if version < 0:
        return "*"
    digits = str(version)
    same_length_patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (len(digits) - i - 1)}"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return "{" + ",".join([*same_length_patterns, "?" * (len(digits) + 1) + "*"]) + "}"
