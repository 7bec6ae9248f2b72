"""Individual audit steps that can be run in isolation.

Use these to debug a report row by inspecting the output of a single cleaning function, join, rule
or selection. They call the same code as the full audit.
"""

from vouchlens.plans.steps.columns import (
    conformed_reward_logs,
    export_table,
    filled_referrals,
    members_as_referrers,
    profile_table,
    reward_columns,
    source_categories,
)
from vouchlens.plans.steps.joins import (
    join_latest_log,
    join_lead,
    join_referee,
    join_referrer,
    join_reward,
    join_status,
    join_transaction,
)
from vouchlens.plans.steps.rules import (
    referrals_with_reason,
    rule_paid_without_reward,
    rule_reward_without_success,
    rule_reward_without_transaction,
    rule_success_without_reward,
    rule_transaction_before_referral,
    rule_valid_rewarded,
    rule_valid_unrewarded,
)
from vouchlens.plans.steps.selection import (
    dedupe_referrals,
    most_recent_referrals,
    newest_reward_logs,
    numbered_referrals,
    referrals_left_out,
    report_tiers,
)
from vouchlens.plans.steps.values import (
    deletion_flags,
    lead_creation_times,
    lead_wall_clocks_in_utc,
    local_payment_times,
    membership_at_referral,
    normalized_payment_labels,
    paid_in_referral_month,
    referral_zones,
    reward_amounts,
    title_cased_referees,
)

__all__ = [
    "conformed_reward_logs",
    "dedupe_referrals",
    "deletion_flags",
    "export_table",
    "filled_referrals",
    "join_latest_log",
    "join_lead",
    "join_referee",
    "join_referrer",
    "join_reward",
    "join_status",
    "join_transaction",
    "lead_creation_times",
    "lead_wall_clocks_in_utc",
    "local_payment_times",
    "members_as_referrers",
    "membership_at_referral",
    "most_recent_referrals",
    "newest_reward_logs",
    "normalized_payment_labels",
    "numbered_referrals",
    "paid_in_referral_month",
    "profile_table",
    "referral_zones",
    "referrals_left_out",
    "referrals_with_reason",
    "report_tiers",
    "reward_amounts",
    "reward_columns",
    "rule_paid_without_reward",
    "rule_reward_without_success",
    "rule_reward_without_transaction",
    "rule_success_without_reward",
    "rule_transaction_before_referral",
    "rule_valid_rewarded",
    "rule_valid_unrewarded",
    "source_categories",
    "title_cased_referees",
]
