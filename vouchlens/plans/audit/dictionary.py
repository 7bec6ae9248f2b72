"""The data dictionary that accompanies the report."""

from pyspark.sql import DataFrame, SparkSession

from vouchlens.operators.frames import constant_frame
from vouchlens.operators.profiling import profile_columns
from vouchlens.plans.audit.layout import REPORT_COLUMNS
from vouchlens.plans.audit.priority import REPORT_QUOTA
from vouchlens.plans.audit.report import referral_report
from vouchlens.sources.csv_files import write_summary_csv
from vouchlens.sources.tables import Source
from vouchlens.workspace import resolve_output_folder, pin

DICTIONARY_OUTPUT = "data_dictionary"

# Maps Spark types to the type names shown to business users.
BUSINESS_TYPES = {
    "bigint": "INTEGER",
    "int": "INTEGER",
    "double": "NUMERIC",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "DATETIME",
    "string": "STRING",
}


def data_dictionary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
) -> DataFrame:
    """Write the report and a data dictionary of each column's description, type and counts."""
    folder = resolve_output_folder(spark, output, "report")
    return write_data_dictionary(referral_report(spark, source, folder, quota), folder)


def write_data_dictionary(report: DataFrame, folder: str) -> DataFrame:
    """Write the data dictionary for ``report`` to ``<folder>/data_dictionary`` and return it."""
    column_metadata = constant_frame(
        report.sparkSession,
        [
            (entry.name, entry.description, BUSINESS_TYPES[entry.dtype])
            for entry in REPORT_COLUMNS
        ],
        {"column": "string", "description": "string", "data_type": "string"},
    )
    column_stats = profile_columns({"report": report}).drop("table", "dtype")
    dictionary = pin(column_metadata.join(column_stats, "column"))
    return write_summary_csv(
        dictionary, f"{folder}/{DICTIONARY_OUTPUT}", sort_column="slot"
    )
