"""Jobs for raw CSV folders ("drops") delivered by franchise clubs, stored as one row per line."""

from vouchlens.plans.exports.drift import export_schema_drift
from vouchlens.plans.exports.franchise import franchise_drop_reports
from vouchlens.plans.exports.ingest import (
    ingest_member_files,
    ingest_referral_files,
    ingest_reward_log_files,
)
from vouchlens.plans.exports.lines import validate_export_lines
from vouchlens.plans.exports.profiles import profile_export_files

__all__ = [
    "export_schema_drift",
    "franchise_drop_reports",
    "ingest_member_files",
    "ingest_referral_files",
    "ingest_reward_log_files",
    "profile_export_files",
    "validate_export_lines",
]
