"""Structured Streaming jobs.

Each job reads the Parquet files that land under ``<source>/<table>.parquet``, stores its checkpoint
and tables under ``output``, and returns its main table once all available input is processed.
Rerunning with the same ``output`` resumes from the checkpoint.

No job sets a watermark, because an audit must not drop late-arriving rows. Results therefore do
not depend on arrival order, batch boundaries or restarts.
"""

from vouchlens.streaming.drops import stream_export_drops
from vouchlens.streaming.payments import (
    stream_hourly_payments,
    stream_referral_payments,
)
from vouchlens.streaming.referrals import (
    stream_classify_referrals,
    stream_velocity_alerts,
)
from vouchlens.streaming.reward_logs import (
    stream_latest_log,
    stream_log_retry_sessions,
    stream_overdue_grants,
)
from vouchlens.streaming.updates import stream_late_updates, stream_merge_updates

__all__ = [
    "stream_classify_referrals",
    "stream_export_drops",
    "stream_hourly_payments",
    "stream_late_updates",
    "stream_latest_log",
    "stream_log_retry_sessions",
    "stream_merge_updates",
    "stream_overdue_grants",
    "stream_referral_payments",
    "stream_velocity_alerts",
]
