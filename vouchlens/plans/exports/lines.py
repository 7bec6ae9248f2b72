"""Validate each export line against its file's header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.csv_text import drop_byte_order_mark, split_fields
from vouchlens.operators.joins import find_hot_keys_for_join, lookup_join
from vouchlens.operators.sizing import ensure_parallelism
from vouchlens.schemas import TABLE_SCHEMAS, Schema
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder, pin

FILE_KEY = ("drop_id", "file_name")
QUARANTINE_SCHEMA: Schema = {**TABLE_SCHEMAS["export_lines"], "outcome": "string"}


def validate_export_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each data line's validation outcome and write rejected lines to a quarantine table."""
    lines = open_tables(spark, source)["export_lines"]
    checked_lines = pin(drop_accepted_text(check_lines(lines)).drop("header", "fields"))
    output_dir = resolve_output_folder(spark, output, "validate_export_lines")
    replace_table(rejected_lines(checked_lines), f"{output_dir}/quarantine")
    return checked_lines.select(*FILE_KEY, "line_no", "outcome", "num_fields")


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate data lines, adding ``outcome``, ``fields``, ``num_fields`` and the file's ``header``.

    The outcome is the first of ``bad_header``, ``blank``, ``repeated_header``, ``bad_quotes`` and
    ``field_count`` that applies, otherwise ``ok``. Joining headers to lines, rather than grouping
    lines by file, lets multiple tasks validate a large file in parallel.
    """
    header_lines = lines.filter("line_no = 1").select(*FILE_KEY, "line_text")
    headers = with_header(header_lines, "line_text").drop("line_text")
    data_lines = ensure_parallelism(lines.filter("line_no != 1"))
    hot_keys = find_hot_keys_for_join(lines, headers, FILE_KEY)
    lines_with_header = lookup_join(
        data_lines, headers, FILE_KEY, spread_by=["line_no"], hot=hot_keys
    )
    outcome = (
        F.when(F.isnull("header"), "bad_header")
        .when(F.col("line_text") == "", "blank")
        .when(F.col("line_text") == F.col("header_text"), "repeated_header")
        .when(F.isnull("fields"), "bad_quotes")
        .when(F.array_size("fields") != F.array_size("header"), "field_count")
        .otherwise("ok")
    )
    num_fields = F.when(
        F.col("outcome").isin("ok", "field_count"), F.array_size("fields")
    )
    return (
        lines_with_header.withColumn("fields", split_fields("line_text"))
        .withColumn("outcome", outcome)
        .withColumn("num_fields", num_fields)
        .drop("header_text")
    )


def with_header(files: DataFrame, first_line_column: str) -> DataFrame:
    """Add ``header_text`` and ``header``, the parsed column names or null if the header is invalid.

    A header is invalid if it is missing, empty, malformed or has duplicate column names.
    """
    column_names = F.col("header")
    is_valid_header = (F.col("header_text") != "") & (
        F.array_distinct(column_names) == column_names
    )
    return (
        files.withColumn("header_text", drop_byte_order_mark(first_line_column))
        .withColumn("header", split_fields("header_text"))
        .withColumn("header", F.when(is_valid_header, column_names))
    )


def is_accepted() -> Column:
    """Return a predicate matching lines that passed validation."""
    return F.col("outcome") == "ok"


def rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, projected to the quarantine schema."""
    return checked_lines.filter(~is_accepted()).select(*QUARANTINE_SCHEMA)


def drop_accepted_text(checked_lines: DataFrame) -> DataFrame:
    """Null out accepted lines' raw text to make pinning cheaper; only the quarantine needs it."""
    return checked_lines.withColumn(
        "line_text", F.when(~is_accepted(), F.col("line_text"))
    )
