"""Reward impact of audit findings: clawbacks, rewards owed and fraud exposure."""

from vouchlens.plans.rewards.exposure import fraud_exposure
from vouchlens.plans.rewards.sampling import reward_audit_sample
from vouchlens.plans.rewards.settlement import reward_clawbacks, rewards_owed

__all__ = ["fraud_exposure", "reward_audit_sample", "reward_clawbacks", "rewards_owed"]
