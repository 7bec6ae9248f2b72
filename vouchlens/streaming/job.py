"""Shared streaming infrastructure: sources, exactly-once output tables and query execution."""

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import fingerprint_files, escape_glob
from vouchlens.schemas import TABLE_SCHEMAS, Schema, to_ddl
from vouchlens.sources.versioned import VersionedTable
from vouchlens.workspace import RollingCheckpoint, resolve_output_folder

# State is unbounded, so store it off-heap in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]
"""Callback taking a micro-batch and its 1-based version. A replayed batch keeps its version."""


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. By default, a job processes all available files and stops."""

    files_per_batch: int | None = None
    poll_every: str | None = None
    """Trigger interval, such as ``1 minute``. If set, the job runs until it is stopped."""


class StreamJob:
    """A streaming query whose checkpoint and output tables share one folder."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        output: str | None,
        pace: Pace,
    ) -> None:
        self._spark = spark
        self._source = escape_glob(os.fspath(source))
        self._pace = pace
        self.folder = resolve_output_folder(spark, output, name)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        reader = self._spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # The braces make the path a glob, which can match a single file as well as a folder.
        # By default, Spark skips files more than a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self._source}/{{{table_name}}}.parquet"
        )

    def table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str] = (),
        bucketed: bool = False,
    ) -> VersionedTable:
        """Return an output table. Writes that use the batch version are applied exactly once."""
        return VersionedTable(
            self._spark, f"{self.folder}/{name}", schema, keys, bucketed
        )

    def indexed(
        self, table_name: str, lookup_df: DataFrame, key: str
    ) -> VersionedTable:
        """Store ``lookup_df`` bucketed by ``key``, reusing it until its source table changes."""
        fingerprint = fingerprint_files(
            self._spark, f"{self._source}/{table_name}.parquet"
        )
        lookup_table = self.table(
            f"lookups/{table_name}-{fingerprint}",
            dict(lookup_df.dtypes),
            [key],
            bucketed=True,
        )
        lookup_table.append(lookup_df, version=0)
        return lookup_table

    def run(
        self,
        stream: DataFrame,
        handler: BatchHandler,
        condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> None:
        """Run the query, passing each micro-batch of new or updated rows to ``handler``.

        Each batch is materialized so it can be read repeatedly; ``condense`` can reduce it first.
        """
        checkpoint = RollingCheckpoint()
        self._execute(
            stream,
            lambda batch, version: handler(checkpoint.pin(condense(batch)), version),
        )

    def keep_current(
        self, aggregates: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table by key, and return the table's rows."""
        table = self.table(name, dict(aggregates.dtypes), keys)

        def upsert_batch(batch: DataFrame, version: int) -> None:
            if table.latest_version() == version:
                # This replayed batch is already committed, but must run to update the state store.
                batch.write.format("noop").mode("append").save()
            else:
                table.upsert(batch, version)

        self._execute(aggregates, upsert_batch)
        return table.read()

    def _execute(self, stream: DataFrame, handler: BatchHandler) -> None:
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: handler(batch, batch_id + 1)
        )
        if self._pace.poll_every:
            writer = writer.trigger(processingTime=self._pace.poll_every)
        else:
            writer = writer.trigger(availableNow=True)
        with _with_state_store_settings(self._spark):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, no matter how far apart the duplicates arrive.

    Streaming deduplication shuffles all rows for a key to one task. Salting with the input
    partition id first mitigates skew, as only one row per key and partition reaches that task.
    """
    salted = stream.withColumn("_origin", F.spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_origin"])
        .drop("_origin")
        .dropDuplicates(list(keys))
    )


@contextmanager
def _with_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens its own state store, so the default of 200 is wasteful in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
