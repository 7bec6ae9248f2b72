"""Profile the columns of each export file, including those outside the expected schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.csv_text import NULL_MARKERS
from vouchlens.functions.parsing import parse_integer, parse_timestamp
from vouchlens.plans.exports.lines import FILE_KEY, check_lines, is_accepted
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS
from vouchlens.sources.csv_files import write_csv
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder, pin

_COUNT_COLUMNS = ["num_rows", "null_count", "distinct_count"]


def profile_export_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a CSV profile with the type and row, null and distinct counts per file and column.

    Only accepted lines are profiled; a file with none yields one row with a null ``column``.
    ``dtype`` is the narrowest type that fits all values, and ``expected`` indicates whether the
    column is in the expected schema.
    """
    lines = open_tables(spark, source)["export_lines"]
    cells = F.inline(
        F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("text"))
    )
    # Aggregate by value first so that type inference runs once per distinct value.
    value_counts = (
        check_lines(lines)
        .filter(is_accepted())
        .select(*FILE_KEY, cells)
        .withColumn("text", F.when(~F.col("text").isin(*NULL_MARKERS), F.col("text")))
        .groupBy(*FILE_KEY, "column", "text")
        .count()
    )
    column_stats = value_counts.groupBy(*FILE_KEY, "column").agg(
        _is_expected().alias("expected"),
        _infer_narrowest_type(F.col("text")).alias("dtype"),
        F.expr("sum(count) AS num_rows"),
        F.expr("sum(if(text IS NULL, count, 0)) AS null_count"),
        F.expr("count(text) AS distinct_count"),
    )
    files = lines.select(*FILE_KEY).distinct()
    profile = pin(
        files.join(column_stats, list(FILE_KEY), "left").fillna(0, _COUNT_COLUMNS)
    )
    write_csv(
        profile,
        f"{resolve_output_folder(spark, output, 'export_profile')}/export_profile",
    )
    return profile


def _is_expected() -> Column:
    expected_by_file = (
        F.when(
            F.col("file_name") == file_name, F.col("column").isin(*TABLE_SCHEMAS[table])
        )
        for table, file_name in AUDIT_FILES.items()
    )
    return F.coalesce(*expected_by_file, F.lit(False))


def _infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first type that fits all non-null values, or null if all values are null."""
    type_checks = {
        "bigint": parse_integer(text).isNotNull(),
        "double": text.rlike(r"\A-?\d++(?:\.\d++)?\z"),
        "boolean": text.rlike(r"(?i)\A(?:true|false)\z"),
        "timestamp_ntz": parse_timestamp(text).isNotNull(),
        "string": F.lit(True),
    }
    return F.coalesce(
        *(
            F.when(F.bool_and(F.when(text.isNotNull(), check)), dtype)
            for dtype, check in type_checks.items()
        )
    )
