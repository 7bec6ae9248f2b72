"""Input data quality: profiling, referential integrity, duplicate keys, time zones, timestamps."""

from vouchlens.plans.quality.keys import conflicting_keys
from vouchlens.plans.quality.links import lookup_key_fanout, referential_integrity
from vouchlens.plans.quality.profiles import monthly_referral_profile, profile_catalog
from vouchlens.plans.quality.times import (
    parse_lead_times,
    repaired_payment_times,
    timezone_audit,
)

__all__ = [
    "conflicting_keys",
    "lookup_key_fanout",
    "monthly_referral_profile",
    "parse_lead_times",
    "profile_catalog",
    "referential_integrity",
    "repaired_payment_times",
    "timezone_audit",
]
