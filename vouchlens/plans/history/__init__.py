"""Jobs that maintain stored tables and build member and referral change histories."""

from vouchlens.plans.history.erasure import erase_deleted_members
from vouchlens.plans.history.merge import (
    merge_referral_updates,
    refresh_changed_verdicts,
)
from vouchlens.plans.history.pseudonyms import pseudonymize_audit_inputs
from vouchlens.plans.history.publish import publish_monthly_verdicts
from vouchlens.plans.history.verdict_periods import verdict_history
from vouchlens.plans.history.versions import (
    dedupe_referral_versions,
    member_history,
    referral_status_history,
)

__all__ = [
    "dedupe_referral_versions",
    "erase_deleted_members",
    "member_history",
    "merge_referral_updates",
    "pseudonymize_audit_inputs",
    "publish_monthly_verdicts",
    "referral_status_history",
    "refresh_changed_verdicts",
    "verdict_history",
]
