"""Detect schema drift by comparing each drop with the expected files and columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.operators.frames import constant_rows
from vouchlens.plans.exports.lines import FILE_KEY, with_header
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS
from vouchlens.sources.tables import Source, open_tables


def export_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the state, missing columns and extra columns of each expected file in each drop."""
    lines = open_tables(spark, source)["export_lines"]
    is_header = F.col("line_no") == 1
    line_counts = lines.groupBy(*FILE_KEY).agg(
        F.count_if(~is_header).alias("data_lines")
    )
    headers = with_header(lines.filter(is_header), "line_text").select(
        *FILE_KEY, "header"
    )
    expected_files = constant_rows(
        [
            (file_name, list(TABLE_SCHEMAS[table]))
            for table, file_name in AUDIT_FILES.items()
        ],
        {"file_name": "string", "expected": "array<string>"},
    )
    state = (
        F.when(F.isnull("data_lines"), "absent")
        .when(F.isnull("header"), "bad_header")
        .when(F.col("data_lines") == 0, "header_only")
        .otherwise("present")
    )
    return (
        lines.select("drop_id")
        .distinct()
        .select("drop_id", expected_files)
        .join(line_counts, list(FILE_KEY), "left")
        .join(headers, list(FILE_KEY), "left")
        .select(
            *FILE_KEY,
            state.alias("state"),
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            _format_name_difference("expected", "header").alias("missing_columns"),
            _format_name_difference("header", "expected").alias("extra_columns"),
        )
    )


def _format_name_difference(left_column: str, right_column: str) -> Column:
    return F.array_join(F.sort_array(F.array_except(left_column, right_column)), ",")
