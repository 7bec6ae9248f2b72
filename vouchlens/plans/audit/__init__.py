"""The referral audit: clean and join seven tables, apply the fraud rules and write the report."""

from vouchlens.plans.audit.dictionary import data_dictionary
from vouchlens.plans.audit.enrichment import (
    enrich_referrals,
    referral_reward_values,
    resolve_referees,
)
from vouchlens.plans.audit.entities import (
    current_leads,
    current_members,
    latest_referral_log,
)
from vouchlens.plans.audit.local_times import localize_referral_times
from vouchlens.plans.audit.missing_files import verdicts_with_missing_files
from vouchlens.plans.audit.other_exports import (
    audit_extended_export,
    stacked_exports_audit,
)
from vouchlens.plans.audit.priority import (
    club_month_reports,
    review_queue,
    tiered_quota,
)
from vouchlens.plans.audit.report import referral_details, referral_report
from vouchlens.plans.audit.run import referral_audit_run
from vouchlens.plans.audit.verdicts import classify_referrals, rule_matches

__all__ = [
    "audit_extended_export",
    "classify_referrals",
    "club_month_reports",
    "current_leads",
    "current_members",
    "data_dictionary",
    "enrich_referrals",
    "latest_referral_log",
    "localize_referral_times",
    "referral_audit_run",
    "referral_details",
    "referral_report",
    "referral_reward_values",
    "resolve_referees",
    "review_queue",
    "rule_matches",
    "stacked_exports_audit",
    "tiered_quota",
    "verdicts_with_missing_files",
]
