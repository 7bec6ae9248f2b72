"""Fraud risk model trained on staff labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchlens.plans.audit.entities import staff_labels_of
from vouchlens.plans.learning.classifier import (
    TEST_START_DATE,
    split_by_time,
    train_and_score,
)
from vouchlens.plans.learning.signals import referral_signals
from vouchlens.sources.tables import Source, open_tables
from vouchlens.workspace import resolve_output_folder

# Counts are encoded as threshold indicators to allow non-monotonic effects: a phone on ten
# referrals suggests a fraud ring, but one on a thousand is a front desk number.
_COUNT_BIN_EDGES = {
    "phone_uses": (2, 3, 5, 30),
    "payment_claims": (2, 3, 5, 100),
    "referee_claims": (2, 3, 5),
    "referrer_volume": (1, 3, 8, 30, 300),
    "same_hour": (2, 3, 5),
}


def fraud_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Predict each referral's fraud probability, covering patterns that the fixed rules miss."""
    tables = open_tables(spark, source)
    signals = referral_signals(tables)
    flags = (
        f"double({name}) AS {name}"
        for name, dtype in signals.dtypes
        if dtype == "boolean"
    )
    count_indicators = (
        f"double({count_col} >= {threshold}) AS {count_col}_from_{threshold}"
        for count_col, thresholds in _COUNT_BIN_EDGES.items()
        for threshold in thresholds
    )
    examples = (
        signals.join(staff_labels_of(tables), "referral_id", "left")
        .withColumn("split", split_by_time(test_from))
        .selectExpr(
            "referral_id",
            "label",
            "split",
            "business_logic_reason",
            *flags,
            *count_indicators,
        )
    )
    folder = resolve_output_folder(spark, output, "fraud_risk_model")
    return train_and_score(examples, "risk", folder, effect_size=1.0)
