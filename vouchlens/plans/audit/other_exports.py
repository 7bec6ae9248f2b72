"""Audits of non-standard exports: appended extracts and another system's extended format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.csv_text import NULL_MARKERS
from vouchlens.plans.audit.layout import REPORT_SCHEMA
from vouchlens.plans.audit.lookups import LEAD
from vouchlens.plans.audit.priority import (
    REPORT_QUOTA,
    priority_order,
    select_for_report,
    with_tier,
)
from vouchlens.plans.audit.report import REPORT_OUTPUT, present, referral_details
from vouchlens.plans.audit.verdicts import classified_referrals
from vouchlens.plans.audit.versions import resolve_and_number_referrals
from vouchlens.sources.csv_files import write_csv
from vouchlens.sources.csv_folder import read_csv_folder
from vouchlens.sources.parquet import replace_table
from vouchlens.workspace import resolve_output_folder, pin


def stacked_exports_audit(
    spark: SparkSession,
    input_folder: str,
    output: str | None = None,
    quota: int = REPORT_QUOTA,
) -> DataFrame:
    """Audit a CSV folder whose referrals file has appended extracts, keeping one version per id.

    Writes the report, and a table of all referrals with the ``update_id`` of the retained
    version, the number of distinct ``versions``, and an ``in_report`` flag.
    """
    folder = resolve_output_folder(spark, output, "stacked")
    input_tables = read_csv_folder(spark, input_folder).opened_together()
    tables, number_lookup = resolve_and_number_referrals(input_tables, folder)
    classified = with_tier(
        classified_referrals(tables, number_lookup, LEAD, whole=True)
    )
    defaults = {
        "update_id": F.lit(None).cast("bigint"),
        "versions": F.lit(1).cast("bigint"),
    }
    missing_columns = {
        name: value
        for name, value in defaults.items()
        if name not in classified.columns
    }
    ranked = pin(classified.withColumns(missing_columns), compact=True)

    selected = select_for_report(ranked, quota)
    write_csv(present(selected.orderBy(*priority_order())), f"{folder}/{REPORT_OUTPUT}")
    # Safe to broadcast: the number of rows selected from the lower tiers is capped by the quota.
    lower_tier_ids = F.broadcast(
        selected.filter("tier > 1").selectExpr("referral_id", "true AS tops_up")
    )
    flagged = ranked.join(lower_tier_ids, "referral_id", "left").withColumn(
        "in_report", F.expr("tier = 1 OR tops_up IS NOT NULL")
    )
    extra_columns = [*defaults, "in_report"]
    details = present(flagged, *extra_columns).select(*REPORT_SCHEMA, *extra_columns)
    return replace_table(details, f"{folder}/referral_details", compact=True)


def audit_extended_export(
    spark: SparkSession,
    input_folder: str,
    output: str | None = None,
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Build the referral details table from a CSV folder that uses multiple null markers.

    As in any CSV folder, the referrals file may include ``num_reward_days`` and
    ``reward_granted_at``, which override the derived values, and ``source_category``, which is
    the fallback when a referred lead has no category.
    """
    return referral_details(
        spark, read_csv_folder(spark, input_folder, missing), output
    )
