"""Test reward settlement on a synthetic referral program with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.support import make_df, make_tables, collect_sorted_rows
from vouchlens.plans import rewards
from vouchlens.schemas import TABLE_SCHEMAS

# Referral ID -> (transaction ID, seven-day reward promised, reward granted, fraud found in staff
# review), ordered oldest first.
CASES = {
    "sound": ("t1", True, True, None),
    "rival_of_sound": ("t1", True, False, None),
    "fraud": ("t2", True, True, True),
    "refunded_but_cleared": ("refund", True, True, False),
    "unpaid": (None, True, True, None),
    "unpaid_but_cleared": (None, True, True, False),
    "waiting": ("t3", True, False, None),
    "rival_of_waiting": ("t3", True, False, None),
    "overlooked": ("t4", False, False, None),
    "waiting_fraud": ("t5", True, False, True),
}


@pytest.fixture(scope="module")
def program(spark):
    paid_at = datetime(2025, 5, 20)
    statuses = {f"t{i}": "PAID" for i in range(1, 6)} | {"refund": " Refunded"}
    referrals, logs, reviews = [], [], []
    for day, (
        referral_id,
        (transaction_id, is_promised, is_granted, is_fraud),
    ) in enumerate(CASES.items(), start=1):
        referrals.append(
            {
                "referral_id": referral_id,
                "referral_at": datetime(2025, 5, day),
                "referrer_id": "member",
                "transaction_id": transaction_id,
                "referral_reward_id": 1 if is_promised else None,
                "user_referral_status_id": 1,
            }
        )
        logs.append((day, referral_id, transaction_id, paid_at, is_granted))
        reviews.append((day, referral_id, paid_at, is_fraud))
    return make_tables(
        spark,
        user_referrals=referrals,
        user_referral_logs=logs,
        referral_reviews=reviews,
        user_referral_statuses=[(1, "Berhasil")],
        referral_rewards=[(1, "7 days")],
        paid_transactions=[
            (*payment, paid_at, None, None, "NEW") for payment in statuses.items()
        ],
    )


def test_staff_review_overrides_invalid_verdict_but_not_refund(spark, program):
    assert collect_sorted_rows(
        rewards.reward_clawbacks(spark, program).select("referral_id", "cause")
    ) == [
        ("fraud", "confirmed_fraud"),
        ("refunded_but_cleared", "payment_reversed"),
        ("unpaid", "invalid_verdict"),
    ]


def test_rewards_owed_deduplicates_by_payment_and_excludes_fraud(spark, program):
    owed_df = rewards.rewards_owed(spark, program).select(
        "referral_id", "promised_days"
    )
    assert collect_sorted_rows(owed_df) == [("overlooked", None), ("waiting", 7)]


@pytest.mark.parametrize(
    ("more_logs", "state"),
    [
        ([], "never_granted"),
        ([("waiting", None, 21, True), ("waiting", None, 22, False)], "taken_back"),
        ([("waiting", None, 21, True), ("waiting", None, 22, None)], None),
        ([("waiting", None, None, True)], None),
        ([("unsound_rival", None, 21, True)], None),
        ([("unpaid", "t3", 21, True)], None),
    ],
)
def test_grant_state_considers_all_grants_for_a_payment(
    spark, program, more_logs, state
):
    extra_rows = {
        "user_referrals": [{"referral_id": "unsound_rival", "transaction_id": "t3"}],
        "user_referral_logs": [
            (
                log_id,
                referral_id,
                transaction_id,
                day and datetime(2025, 5, day),
                is_granted,
            )
            for log_id, (referral_id, transaction_id, day, is_granted) in enumerate(
                more_logs, start=100
            )
        ],
    }
    extended_tables = {
        name: program[name].union(make_df(spark, rows, **TABLE_SCHEMAS[name]))
        for name, rows in extra_rows.items()
    }
    owed_df = rewards.rewards_owed(spark, program.replacing(**extended_tables))
    assert (
        dict(collect_sorted_rows(owed_df.select("transaction_id", "grant_state"))).get(
            "t3"
        )
        == state
    )


def test_fraud_exposure_weights_undecided_referrals_by_fraud_rate_per_reason(
    spark, program
):
    exposure = rewards.fraud_exposure(spark, program).first()
    assert exposure[:5] == (None, 10, 4, 2, 7)
    fully_valid_rate = 1.5 / 2
    no_payment_rate = 0.5 / 2
    unrewarded_rate = 0.5 / 1
    unmatched_rate = 1.5 / 3
    expected_undecided_fraud = (
        fully_valid_rate + no_payment_rate + unrewarded_rate + 3 * unmatched_rate
    )
    assert exposure["expected_fraud"] == pytest.approx(2 + expected_undecided_fraud)
    assert exposure["expected_days"] == pytest.approx(
        7 + 7 * (fully_valid_rate + no_payment_rate)
    )


def test_audit_sample_is_systematic_and_can_select_long_rewards_repeatedly(
    spark, program
):
    def collect_sample(**options):
        sample_df = rewards.reward_audit_sample(spark, program, **options)
        return collect_sorted_rows(
            sample_df.select("first_day", "hits", "represented_days")
        )

    # Five seven-day rewards cover cumulative days 1 to 35.
    assert collect_sample(first_drawn=7, interval=15) == [(1, 1, 15), (22, 1, 15)]
    assert collect_sample(first_drawn=1, interval=5) == [
        (1, 2, 10),
        (8, 1, 5),
        (15, 2, 10),
        (22, 1, 5),
        (29, 1, 5),
    ]
