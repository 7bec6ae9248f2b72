"""Tests for jobs that depend on event order, using synthetic data and hand-computed results."""

from datetime import datetime

import pytest

from tests.support import make_tables, collect_sorted_rows
from vouchlens.plans import abuse, history, rule_studies


def may_datetime(day):
    return day and datetime(2025, 5, day)


def test_lists_only_earliest_event_per_type_before_referral(spark):
    columns = ("referral_id", "referral_at", "updated_at", "transaction_id")
    referrals = [
        ("late", may_datetime(10), may_datetime(9), "t"),
        ("prompt", may_datetime(8), may_datetime(8), "t"),
    ]
    referrals.append(("undated", None, may_datetime(1), "t"))
    tables = make_tables(
        spark,
        user_referrals=[dict(zip(columns, referral)) for referral in referrals],
        paid_transactions=[("t", "PAID", may_datetime(8))],
        user_referral_logs=[
            (n, "late", None, may_datetime(day))
            for n, day in enumerate([7, 5, 12, None])
        ],
        referral_reviews=[
            (1, "late", may_datetime(11)),
            (2, "prompt", may_datetime(4)),
        ],
    )
    early_events_df = abuse.events_before_referral(spark, tables)
    assert collect_sorted_rows(
        early_events_df.selectExpr("referral_id", "event", "seconds_early / 86400")
    ) == [
        ("late", "payment", 2),
        ("late", "reward_check", 5),
        ("late", "update", 1),
        ("prompt", "staff_review", 4),
    ]


def test_reversals_compare_the_first_and_the_last_decision(spark):
    decision_sequences = (
        [[True, True]] * 3 + [[False, True, False]] * 4 + [[True, False, None]] * 2
    )
    decision_sequences += [[False, True], [True], [None, True]]
    reviews = [
        (100 * referral_id - step, str(referral_id), may_datetime(step + 1), is_fraud)
        for referral_id, decisions in enumerate(decision_sequences)
        for step, is_fraud in enumerate(decisions)
    ]
    referrals = [
        {"referral_id": str(referral_id)}
        for referral_id in range(len(decision_sequences))
    ]
    tables = make_tables(spark, user_referrals=referrals, referral_reviews=reviews)
    (row,) = rule_studies.staff_decision_reversals(spark, tables).collect()
    assert (row.decided_again, row.cleared_later, row.caught_later) == (10, 2, 1)
    # Cohen's kappa: observed agreement is 0.7 and chance agreement is 0.5.
    assert (row.reversal_rate, row.kappa) == pytest.approx(
        (0.3, (0.7 - 0.5) / (1 - 0.5))
    )


def test_referral_is_valid_only_while_paid_and_granted(spark):
    grants = [(2, True), (6, True), (7, False), (8, True), (8, False), (9, True)]
    referral = {
        "referral_id": "r",
        "referral_at": may_datetime(1),
        "transaction_id": "t",
    }
    tables = make_tables(
        spark,
        user_referrals=[
            {**referral, "referral_reward_id": 1, "user_referral_status_id": 1}
        ],
        user_referral_statuses=[(1, "Berhasil")],
        referral_rewards=[(1, "7 days")],
        paid_transactions=[("t", "PAID", may_datetime(4), None, None, "NEW")],
        user_referral_logs=[
            (n, "r", "t", may_datetime(day), is_granted)
            for n, (day, is_granted) in enumerate(grants)
        ],
    )
    periods_df = history.verdict_history(spark, tables).drop(
        "referral_id", "business_logic_reason"
    )
    assert collect_sorted_rows(periods_df) == [
        (1, may_datetime(1), may_datetime(4), False),
        (2, may_datetime(4), may_datetime(7), True),
        (3, may_datetime(7), may_datetime(9), False),
        (4, may_datetime(9), None, True),
    ]
