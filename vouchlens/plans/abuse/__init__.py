"""Detection of abuse patterns across referrals that row-level fraud rules cannot catch."""

from vouchlens.plans.abuse.bursts import club_volume_spikes, referrer_velocity
from vouchlens.plans.abuse.chronology import events_before_referral
from vouchlens.plans.abuse.grants import (
    grant_state_at_payment,
    reward_grant_reconciliation,
)
from vouchlens.plans.abuse.payments import match_unlinked_payments, reused_transactions
from vouchlens.plans.abuse.people import (
    first_referrer_attribution,
    self_referrals,
    shared_referee_phones,
    similar_referee_names,
)

__all__ = [
    "club_volume_spikes",
    "events_before_referral",
    "first_referrer_attribution",
    "grant_state_at_payment",
    "match_unlinked_payments",
    "referrer_velocity",
    "reused_transactions",
    "reward_grant_reconciliation",
    "self_referrals",
    "shared_referee_phones",
    "similar_referee_names",
]
