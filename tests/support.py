"""Helpers for building small test inputs and comparing results with their SQL specifications."""

import csv
import math
import os
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vouchlens.schemas import TABLE_SCHEMAS, Schema, to_ddl
from vouchlens.session import build_session
from vouchlens.sources.tables import Tables, tables_from_dataframes
from vouchlens.specs import load_specification

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def start_test_session() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*,4]",
            "spark.driver.memory": "8g",
            # Enlarge the code cache: one JVM compiles generated code for about a thousand queries.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: float) -> Iterator[None]:
    """Drop all shuffle output at intervals of ``every`` seconds.

    Output is dropped at most three times, because a stage gets only four attempts.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(3):
            if not finished.wait(every):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        finished.set()
        fault_injector.join()


@contextmanager
def counting_shuffle(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the ``bytes`` and ``rows`` the block shuffled."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()

    def read_counters() -> dict[str, int]:
        counters = {"bytes": "shuffleBytesWritten", "rows": "shuffleRecordsWritten"}
        return {
            unit: registry.counter(name).getCount() for unit, name in counters.items()
        }

    baseline, deltas = read_counters(), {}
    yield deltas
    deltas.update(
        {unit: count - baseline[unit] for unit, count in read_counters().items()}
    )


def sample_folder(scale: str) -> str:
    """Return the sample data folder for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: Schema, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], **schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def make_tables(spark: SparkSession, **rows: Iterable[Mapping | Sequence]) -> Tables:
    """Build in-memory tables. Omitted tables are empty."""
    dfs = {
        name: make_df(spark, records, **TABLE_SCHEMAS[name])
        for name, records in rows.items()
    }
    return tables_from_dataframes(spark, dfs)


def write_tables(folder: Path, rows: Mapping[str, Iterable[Mapping | Sequence]]) -> str:
    """Write all tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output in file order, as an external consumer would."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query on the tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(value is not None, _round_float(value)) for value in row],
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small float errors."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(table)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_specification(actual: DataFrame, name: str, folder: str) -> None:
    assert_same_result(actual, run_sql(load_specification(name), folder))


def _round_float(value: object) -> object:
    return float(f"{value:.6g}") if isinstance(value, float) else value


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
