"""Referral graph analysis: rings, chains, cycles, influence and proximity to confirmed fraud."""

from vouchlens.plans.network.groups import (
    referral_communities,
    referral_cycles,
    referral_rings,
)
from vouchlens.plans.network.reach import (
    fraud_proximity,
    referral_chains,
    referrer_influence,
)

__all__ = [
    "fraud_proximity",
    "referral_chains",
    "referral_communities",
    "referral_cycles",
    "referral_rings",
    "referrer_influence",
]
