"""Checkpoints and temporary storage in the cluster's shared folder.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their
lineage, lets them survive executor loss, and gives Spark accurate size statistics for planning
downstream joins.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import escape_glob, resolve_hadoop_path

# Slower than Spark's default codec, but roughly halves the storage size of IDs and other text.
COMPACT_CODEC = "zstd"

# Checkpoints created so far in this thread's innermost ``temporary_pins`` block.
_temporary: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vouchlens-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/vouchlens/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a new path for the job in the shared folder."""
    return str(output).rstrip("/") if output else new_temp_path(spark, job_name)


def pin(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
    compact: bool = False,
) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and return a DataFrame that reads the stored copy.

    The checkpoint lasts until the application or the enclosing :func:`temporary_pins` block ends.
    ``settings`` overrides the Spark config for this write only, leaving the session unchanged.
    ``compact`` enables stronger compression, which is worthwhile for large, text-heavy tables.
    """
    return _store(rows, _temporary.get([]), partition_by, settings, compact)[0]


def pin_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint with :func:`pin` and count rows (matching ``where``, if given) in the same pass."""
    observed_df, observation = _observe_row_count(rows, where)
    return pin(observed_df), observation.get["rows"]


def get_observed_metrics(observation: Observation) -> dict[str, object]:
    """Return a completed action's metrics, or an empty dict if Spark optimized the observation away."""
    return observation.get if observation._jo.getRow().length() else {}


@contextmanager
def temporary_pins() -> Iterator[None]:
    """Delete the checkpoints that this thread creates inside the block when it exits.

    To keep the block's result, store it with a :class:`RollingCheckpoint` created outside it.
    """
    checkpoints: list[tuple[SparkSession, str]] = []
    token = _temporary.set(checkpoints)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in checkpoints:
            _delete_checkpoint(spark, path)


class RollingCheckpoint:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint.

    Each call invalidates the DataFrame returned by the previous call.
    """

    def __init__(self, compact: bool = False) -> None:
        self._compact = compact
        self._own_path: str | None = None
        self._block = _temporary.get([])

    def pin(self, rows: DataFrame) -> DataFrame:
        previous_path = self._own_path
        checkpointed_df, self._own_path = _store(
            rows, self._block, compact=self._compact
        )
        if previous_path:
            _delete_checkpoint(rows.sparkSession, previous_path)
        return checkpointed_df

    def pin_and_count(
        self, rows: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        observed_df, observation = _observe_row_count(rows, where)
        return self.pin(observed_df), observation.get["rows"]


def _observe_row_count(
    rows: DataFrame, where: Column | None
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    count = F.count(F.lit(1)) if where is None else F.count_if(where)
    return rows.observe(observation, count.alias("rows")), observation


def _store(
    rows: DataFrame,
    scoped_checkpoints: list[tuple[SparkSession, str]],
    partition_by: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
    compact: bool = False,
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_temp_path(spark, "pinned")
    with _with_session_settings(rows, settings) as configured_df:
        writer = configured_df.write.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPACT_CODEC if compact else None)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    scoped_checkpoints.append((spark, path))
    return spark.read.schema(rows.schema).parquet(escape_glob(path)), path


def _delete_checkpoint(spark: SparkSession, checkpoint_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, checkpoint_path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


@contextmanager
def _with_session_settings(
    rows: DataFrame, settings: Mapping[str, str] | None
) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session with ``settings`` applied, or as is if there are none."""
    if not settings:
        yield rows
        return
    spark = rows.sparkSession
    view_name = f"pinning_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
