"""Test the fraud rules by overriding fields of a valid baseline referral."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import make_df
from vouchlens.plans.audit.verdicts import REASONS, UNMATCHED, with_verdict

REFERRAL_AT = datetime(2024, 5, 10, 10)
BEFORE_REFERRAL = REFERRAL_AT - timedelta(milliseconds=500)
VALID_REFERRAL = {
    "reward_value": (10.0, "double"),
    "referral_status": ("Berhasil", "string"),
    "referral_at": (REFERRAL_AT, "timestamp_ntz"),
    "transaction_id": ("t", "string"),
    "transaction_status": ("PAID", "string"),
    "transaction_type": ("NEW", "string"),
    "transaction_at": (REFERRAL_AT + timedelta(days=1), "timestamp_ntz"),
    "membership_expired_date": (date(2025, 1, 1), "date"),
    "is_deleted": (False, "boolean"),
    "reward_granted_at": (REFERRAL_AT + timedelta(days=2), "timestamp_ntz"),
}
UNKNOWN_PAYMENT = dict.fromkeys(
    ["transaction_status", "transaction_type", "transaction_at"]
)
NO_PAYMENT = UNKNOWN_PAYMENT | {"transaction_id": None}

CASES = [
    ({}, "valid_1"),
    ({"transaction_at": REFERRAL_AT}, "valid_1"),
    ({"referral_status": " BERHASIL\t", "transaction_status": " paid "}, "valid_1"),
    ({"membership_expired_date": None, "is_deleted": None}, "valid_1"),
    ({"referral_status": "Menunggu", "reward_value": None}, "valid_2"),
    (
        {
            "referral_status": "Tidak Berhasil",
            "reward_value": 0,
            "transaction_at": BEFORE_REFERRAL,
        },
        "valid_2",
    ),
    ({"referral_status": "Menunggu"}, "invalid_1"),
    ({"referral_status": None}, "invalid_1"),
    (NO_PAYMENT | {"referral_status": "Menunggu"}, "invalid_1"),
    (NO_PAYMENT, "invalid_2"),
    ({"reward_value": None}, "invalid_3"),
    (NO_PAYMENT | {"reward_value": None}, "invalid_4"),
    ({"reward_value": 0, "transaction_at": BEFORE_REFERRAL}, "invalid_4"),
    ({"transaction_at": BEFORE_REFERRAL}, "invalid_5"),
    ({"membership_expired_date": REFERRAL_AT.date()}, None),
    ({"is_deleted": True}, None),
    ({"reward_granted_at": None}, None),
    ({"transaction_type": "REJOIN"}, None),
    ({"transaction_status": "REFUNDED"}, None),
    ({"transaction_at": datetime(2024, 6, 1)}, None),
    ({"transaction_at": datetime(2025, 5, 11)}, None),
    ({"referral_at": None}, None),
    (UNKNOWN_PAYMENT, None),
    ({"reward_value": -5}, None),
    (NO_PAYMENT | {"referral_status": None, "reward_value": None}, None),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    baseline = {name: value for name, (value, _) in VALID_REFERRAL.items()}
    schema = {name: dtype for name, (_, dtype) in VALID_REFERRAL.items()}
    return with_verdict(
        make_df(spark, [baseline | overrides for overrides, _ in CASES], **schema)
    ).collect()


@pytest.mark.parametrize("case", range(len(CASES)))
def test_first_matching_rule_determines_verdict(verdicts, case):
    overrides, expected_rule = CASES[case]
    assert verdicts[case]["business_logic_reason"] == REASONS.get(
        expected_rule, UNMATCHED
    ), overrides
    assert verdicts[case]["is_business_logic_valid"] == (
        expected_rule in ("valid_1", "valid_2")
    )
