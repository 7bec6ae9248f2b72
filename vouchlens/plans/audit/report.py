"""The full audit table and the priority report derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.enrichment import with_descriptive_columns
from vouchlens.plans.audit.layout import FILL_VALUES, REPORT_SCHEMA
from vouchlens.plans.audit.local_times import with_local_times
from vouchlens.plans.audit.lookups import LEAD, Lookup
from vouchlens.plans.audit.priority import (
    PRIORITY_COLUMNS,
    REPORT_QUOTA,
    priority_order,
    select_for_report,
    with_tier,
)
from vouchlens.plans.audit.verdicts import classified_referrals, fully_valid_referrals
from vouchlens.plans.audit.versions import REFERRAL_NUMBER, resolve_and_number_referrals
from vouchlens.sources.csv_files import write_csv
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin

REPORT_OUTPUT = "final_output"


def referral_details(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Number, clean, classify and localize every referral, and write the result as a table."""
    folder = resolve_output_folder(spark, output, "details")
    tables, number_lookup = _resolve_and_number(open_tables(spark, source), folder)
    details = present(
        classified_referrals(tables.opened_together(), number_lookup, LEAD, whole=True)
    )
    return replace_table(details, f"{folder}/referral_details", compact=True)


def referral_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
) -> DataFrame:
    """Write all fully valid rewarded referrals as CSV, filling any remaining quota by priority.

    The report has ``max(tier 1 rows, min(quota, referrals))`` rows, and its files are sorted by
    priority. Row numbers are assigned before selection, so they have gaps.
    If rows with the same id conflict, the one with the best verdict takes precedence.

    Only the referrals are read twice. For a CSV source, large lookups are therefore parsed
    directly into the joins, pruned to the columns that the report needs.
    """
    folder = resolve_output_folder(spark, output, "report")
    tables, number_lookup = _resolve_and_number(open_tables(spark, source), folder)
    return write_report(tables, f"{folder}/{REPORT_OUTPUT}", quota, number_lookup)


def write_report(
    tables: Tables, path: str, quota: int, number_lookup: Lookup = REFERRAL_NUMBER
) -> DataFrame:
    """Write and return the report, with a quota and a partition for each scope of ``tables``.

    Rows are cleaned and localized after selection to avoid processing excluded rows.
    """
    report_rows = _build_report_rows(tables, quota, number_lookup)
    sorted_rows = report_rows.orderBy(*tables.scope, *priority_order("priority."))
    write_csv(sorted_rows.drop("priority"), path, partition_by=tables.scope)
    return report_rows.drop("priority")


def present(numbered: DataFrame, *leading_columns: str) -> DataFrame:
    """Clean and localize classified referrals, select the report columns and fill nulls."""
    localized = with_local_times(with_descriptive_columns(numbered))
    return localized.selectExpr(*leading_columns, *REPORT_SCHEMA).fillna(FILL_VALUES)


def _resolve_and_number(tables: Tables, folder: str) -> tuple[Tables, Lookup]:
    with tables.opening_small_lookups():
        return resolve_and_number_referrals(tables, folder)


def _build_report_rows(tables: Tables, quota: int, number_lookup: Lookup) -> DataFrame:
    """Materialize the report rows with a ``priority`` struct for sorting."""

    def format_rows(selected: DataFrame) -> DataFrame:
        ranked = selected.withColumn("priority", F.struct(*PRIORITY_COLUMNS))
        return present(ranked, *tables.scope, "priority")

    def build_first_tier(input_tables: Tables) -> DataFrame:
        return format_rows(
            with_tier(fully_valid_referrals(input_tables, number_lookup, LEAD))
        )

    def build_all_tiers(input_tables: Tables) -> DataFrame:
        return with_tier(classified_referrals(input_tables, number_lookup, LEAD))

    # Fast path: tier 1 is much cheaper to compute and fills the quota on all but tiny datasets.
    if not tables.scope:
        selected, row_count = tables.pin_in_one_pass(build_first_tier)
        if row_count >= quota:
            return selected
    ranked, _ = tables.pin_in_one_pass(build_all_tiers)
    return pin(format_rows(select_for_report(ranked, quota, tables.scope)))
