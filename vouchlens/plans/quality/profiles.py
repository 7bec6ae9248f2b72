"""Exact profiles of the input tables, before any cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchlens.functions.times import month_or_unknown, month_start
from vouchlens.operators.frames import empty_frame
from vouchlens.operators.profiling import profile_groups, profile_tables
from vouchlens.schemas import AUDIT_FILES, TABLE_SCHEMAS
from vouchlens.sources.csv_files import write_summary_csv
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder

PROFILE_OUTPUT = "profiling_report"


def profile_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each audit column's type and its row, null and exact distinct counts to CSV.

    A table that is empty or has no CSV file yields one row with no column name. All seven tables
    are profiled in a single pass, without materializing the parsed CSV files.
    """

    def build_profile(tables: Tables) -> DataFrame:
        names = sorted(AUDIT_FILES)
        return profile_tables(
            {name: _get_table_or_empty(spark, tables, name) for name in names}
        )

    profile, _ = open_tables(spark, source).pin_in_one_pass(build_profile)
    path = f"{resolve_output_folder(spark, output, 'profile')}/{PROFILE_OUTPUT}"
    return write_summary_csv(profile, path, sort_column="slot")


def monthly_referral_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the referral table by month to detect columns that become null or constant."""
    referrals = open_tables(spark, source)["user_referrals"]
    profile = profile_groups(
        referrals.withColumn("month", month_start("referral_at")), ["month"]
    )
    null_share = F.col("null_count") / F.col("num_rows")
    window = Window.partitionBy("column").orderBy("month")
    is_consecutive_month = F.add_months(F.lag("month").over(window), 1) == F.col(
        "month"
    )
    return profile.select(
        month_or_unknown("month").alias("referral_month"),
        "column",
        "num_rows",
        "null_count",
        "distinct_count",
        null_share.alias("null_share"),
        F.when(is_consecutive_month, F.lag(null_share).over(window)).alias(
            "previous_null_share"
        ),
    )


def _get_table_or_empty(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    try:
        return tables[name]
    except FileNotFoundError:
        return empty_frame(spark, TABLE_SCHEMAS[name])
