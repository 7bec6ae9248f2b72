"""Approximate metrics from fixed-size, mergeable sketches.

Intended for routine runs where exact aggregation is too expensive.
"""

from vouchlens.plans.sketches.clubs import approx_payment_lag, approx_rolling_referees
from vouchlens.plans.sketches.columns import approx_heavy_keys, approx_profile_catalog

__all__ = [
    "approx_heavy_keys",
    "approx_payment_lag",
    "approx_profile_catalog",
    "approx_rolling_referees",
]
