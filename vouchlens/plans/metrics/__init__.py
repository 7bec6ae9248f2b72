"""Business metrics: verdict summaries, referrer rankings, reward cost and conversion."""

from vouchlens.plans.metrics.conversion import (
    lead_status_transitions,
    payment_survival_curve,
    referral_funnel,
)
from vouchlens.plans.metrics.referrers import (
    referrer_cohort_retention,
    referrer_scorecard,
    top_referrers_per_club,
)
from vouchlens.plans.metrics.verdicts import (
    invalid_referral_patterns,
    reward_days_ledger,
    verdict_mix_drift,
    verdict_rollup,
)

__all__ = [
    "invalid_referral_patterns",
    "lead_status_transitions",
    "payment_survival_curve",
    "referral_funnel",
    "referrer_cohort_retention",
    "referrer_scorecard",
    "reward_days_ledger",
    "top_referrers_per_club",
    "verdict_mix_drift",
    "verdict_rollup",
]
