"""Fraud rule evaluation: masked violations, coverage gaps and sensitivity analysis."""

from vouchlens.plans.rule_studies.coverage import (
    explain_unmatched_referrals,
    masked_violations,
    rule_precision,
)
from vouchlens.plans.rule_studies.decisions import staff_decision_reversals
from vouchlens.plans.rule_studies.what_if import (
    clock_tolerance_impact,
    local_calendar_impact,
)

__all__ = [
    "clock_tolerance_impact",
    "explain_unmatched_referrals",
    "local_calendar_impact",
    "masked_violations",
    "rule_precision",
    "staff_decision_reversals",
]
