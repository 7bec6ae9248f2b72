"""Machine learning jobs for fraud, conversion, segmentation, forecasts, anomalies and identity."""

from vouchlens.plans.learning.anomalies import referrer_anomaly_scores
from vouchlens.plans.learning.conversion import referral_conversion_model
from vouchlens.plans.learning.forecast import club_volume_forecast
from vouchlens.plans.learning.fraud_risk import fraud_risk_model
from vouchlens.plans.learning.identity import referee_identity_resolution
from vouchlens.plans.learning.segments import referrer_segments

__all__ = [
    "club_volume_forecast",
    "fraud_risk_model",
    "referee_identity_resolution",
    "referral_conversion_model",
    "referrer_anomaly_scores",
    "referrer_segments",
]
