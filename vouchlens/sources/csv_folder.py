"""The audit's input folder: seven CSV tables with headers and ``null`` as the null marker."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.filesystem import exists
from vouchlens.functions.parsing import parse_flag, parse_integer, parse_loose_timestamp
from vouchlens.operators.frames import conformed_columns, empty_frame
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS, Schema
from vouchlens.sources.csv_files import CsvTable, write_csv_with_null_marker
from vouchlens.sources.tables import Tables
from vouchlens.workspace import RollingCheckpoint

logger = logging.getLogger(__name__)

NULL_MARKER = "null"
# Checkpointing a table this small uses one otherwise idle task and gives Spark its size statistics.
_SMALL_TABLE_BYTES = 64 << 20

# Columns that only some exports include. The audit uses them when present.
_OPTIONAL_COLUMNS = {
    "user_referrals": {
        "update_id": "bigint",
        "source_category": "string",
        "num_reward_days": "int",
        "reward_granted_at": "timestamp_ntz",
    },
    "user_referral_logs": {"reward_granted_at": "timestamp_ntz"},
    "referral_rewards": {"num_reward_days": "bigint"},
}
# Legacy column names used by older exports.
_ALIASES = {"is_reward_granted": ["reward_granted"]}


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    missing: Collection[str] = (),
    undeclared: bool = False,
    max_record_bytes: int | None = None,
) -> Tables:
    """Open the seven audit tables with their declared schemas, parsing each once on first access.

    Columns are matched by header name, in any order; missing columns and unparseable values are
    null. A missing lookup file logs a warning and yields an empty table. The referrals file is
    required, so accessing that table raises ``FileNotFoundError`` if the file is missing.

    ``missing`` lists additional null markers, which apply even when quoted. With ``undeclared``,
    columns that are not in the schema are appended as strings so that they can be profiled.
    Records of any length are accepted unless ``max_record_bytes`` sets a limit.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no input folder {folder}.")

    def find_table(table: str) -> CsvTable | None:
        if table not in AUDIT_FILES:
            raise ValueError(
                f"A CSV folder holds only the seven audit tables, not {table}."
            )

        def cast_columns(names: list[str]) -> list[Column]:
            return _typed_columns(table, tuple(names), undeclared)

        path = f"{folder}/{AUDIT_FILES[table]}"
        try:
            return CsvTable(
                spark, path, NULL_MARKER, missing, max_record_bytes, cast_columns
            )
        except FileNotFoundError:
            if table == "user_referrals":
                raise FileNotFoundError(
                    f"The audit needs the referrals file {path}."
                ) from None
            logger.warning(
                "%s is missing; %s is treated as a table without rows.", path, table
            )
            return None

    return _CsvFolder(spark, find_table)


class _CsvFolder(Tables):
    """CSV-backed tables that are checkpointed on access, unless a job reads them in one pass."""

    def __init__(
        self, spark: SparkSession, find: Callable[[str], CsvTable | None]
    ) -> None:
        super().__init__(self._store)
        self._spark, self._find = spark, cache(find)
        self._copies: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in TABLE_SCHEMAS}

    def pin_in_one_pass(
        self, build: Callable[[Tables], DataFrame]
    ) -> tuple[DataFrame, int]:
        checkpoint = RollingCheckpoint()
        while True:
            tables, validators = self._tentative()
            result = checkpoint.pin_and_count(build(tables))
            failed_tables = [
                name for name, validate in validators.items() if not validate()
            ]
            if not failed_tables:
                return result
            for name in failed_tables:
                self._store(name)

    def _tentative(self) -> tuple[Tables, dict[str, Callable[[], bool]]]:
        """Return single-pass tables and their validators, registered as each table is accessed."""
        validators = {}

        def prepare(name: str) -> tuple[DataFrame, Callable[[], bool]]:
            if name in self._copies or not self._find(name):
                return self[name], lambda: True
            return self._find(name).tentative()

        def load_table(name: str) -> DataFrame:
            df, validators[name] = (
                futures[name].result() if name in futures else prepare(name)
            )
            return df

        with ThreadPoolExecutor() as pool:
            futures = {name: pool.submit(prepare, name) for name in AUDIT_FILES}
        return Tables(load_table), validators

    def _store(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._copies:
                table = self._find(name)
                schema = TABLE_SCHEMAS[name]
                self._copies[name] = (
                    table.stored() if table else empty_frame(self._spark, schema)
                )
            return self._copies[name]

    def _is_cheap_to_open(self, name: str) -> bool:
        with self._locks[name]:
            return not self._find(name) or self._find(name).size <= _SMALL_TABLE_BYTES


def drop_undeclared_columns(tables: Tables) -> Tables:
    """Select only the declared columns from each table of a CSV folder."""
    return Tables(
        lambda table: tables[table].select(
            *_declared_schema(table, tables[table].columns)
        )
    )


def read_csv_table(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Read one table from the folder. See :func:`read_csv_folder` for behavior and options."""
    return read_csv_folder(spark, folder, **options)[table]


def write_csv_table(
    rows: DataFrame, folder: str, table: str, compression: str | None = None
) -> None:
    """Overwrite one table in the folder, in the format that :func:`read_csv_table` expects.

    ``compression`` is the codec for the part files, such as ``gzip``. Each task writes one file.
    """
    write_csv_with_null_marker(
        rows, f"{folder}/{AUDIT_FILES[table]}", NULL_MARKER, compression
    )


@cache
def _typed_columns(
    table: str, names: tuple[str, ...], undeclared: bool
) -> list[Column]:
    parsers = {
        "bigint": _parse_id,
        "int": lambda text: text.try_cast("double").try_cast("int"),
        "boolean": _parse_nullable_flag,
        "date": parse_loose_timestamp,
        "timestamp_ntz": parse_loose_timestamp,
    }
    schema = _declared_schema(table, names)
    extra_columns = {
        name: "string" for name in names if undeclared and name.lower() not in schema
    }
    return conformed_columns(names, {**schema, **extra_columns}, _ALIASES, parsers)


def _declared_schema(table: str, source_columns: Collection[str]) -> Schema:
    optional = _OPTIONAL_COLUMNS.get(table, {}).items()
    present = {name: dtype for name, dtype in optional if name in source_columns}
    return {**TABLE_SCHEMAS[table], **present}


def _parse_id(text: Column) -> Column:
    return F.coalesce(text.try_cast("bigint"), parse_integer(text))


def _parse_nullable_flag(text: Column) -> Column:
    return F.when(text.isNotNull(), parse_flag(text))
