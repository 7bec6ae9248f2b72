"""Simulate the impact of each missing lookup file on the audit."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.plans.audit.enrichment import derive_source_category
from vouchlens.plans.audit.layout import FILL_VALUES
from vouchlens.plans.audit.lookups import AUDIT_LOOKUPS, referrals_with
from vouchlens.plans.audit.verdicts import verdict_reason
from vouchlens.schemas import AUDIT_FILES
from vouchlens.sources.tables import Source, open_tables

logger = logging.getLogger(__name__)


def verdicts_with_missing_files(spark: SparkSession, source: Source) -> DataFrame:
    """Count referrals by reason and source category, with all files and with each lookup missing.

    A missing file only nulls out the columns it supplies, so the tables are joined once and every
    referral is classified in seven scenarios, each with a different set of columns set to null.
    """
    tables = open_tables(spark, source)
    masked_columns = {}
    for lookup in AUDIT_LOOKUPS:
        logger.warning("Auditing as if %s were missing.", AUDIT_FILES[lookup.table])
        is_present = F.col("missing_table") != lookup.table
        lookup_columns = set(lookup.rows(tables).columns) - {*tables.scope, lookup.key}
        masked_columns |= {
            name: F.when(is_present, F.col(name)) for name in lookup_columns
        }

    scenarios = F.lit(["none", *(lookup.table for lookup in AUDIT_LOOKUPS)])
    category = F.coalesce(
        derive_source_category(), F.lit(FILL_VALUES["referral_source_category"])
    )
    return (
        referrals_with(tables, *AUDIT_LOOKUPS)
        .withColumn("missing_table", F.explode(scenarios))
        .withColumns(masked_columns)
        .groupBy(
            "missing_table",
            verdict_reason().alias("business_logic_reason"),
            category.alias("referral_source_category"),
        )
        .agg(F.count("*").alias("referrals"))
    )
