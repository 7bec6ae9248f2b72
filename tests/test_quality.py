"""Test data quality checks on tables that violate the sample data's invariants."""

from datetime import datetime

from tests.support import (
    assert_matches_specification,
    make_tables,
    collect_sorted_rows,
    write_tables,
)
from vouchlens.plans import quality


def test_allows_exact_duplicates_but_flags_conflicting_and_null_keys(spark, tmp_path):
    rows_by_table = {
        "user_referrals": [
            {"referral_id": "moved", "referee_id": "x"},
            {"referral_id": "moved", "referee_name": "x"},
            *[{"referral_id": "copied"}] * 3,
        ],
        "paid_transactions": [{"transaction_id": "copied"}] * 2,
        "user_logs": [{"user_id": "a"}, {"user_id": "b"}, {"id": 1}],
    }
    data_dir = write_tables(tmp_path, rows_by_table)
    result_df = quality.conflicting_keys(spark, data_dir)
    assert collect_sorted_rows(result_df.filter("num_rows > 0")) == [
        ("paid_transactions", "transaction_id", 2, 0, 1, 0, True),
        ("user_logs", "id", 3, 2, 0, 0, False),
        ("user_referrals", "referral_id", 5, 0, 2, 1, False),
    ]
    assert_matches_specification(result_df, "conflicting_keys", data_dir)


def test_repairs_only_missing_or_invalid_timezones(spark):
    timezones = ["Asia/Makassar", "Asia/Makassar", "Asia/Tokyo", None, "WITA"]
    paid_at = datetime(2025, 5, 1, 17, 30)
    payments = [
        (f"t{i}", "PAID", paid_at, "BAY", tz, "NEW") for i, tz in enumerate(timezones)
    ]
    repaired_df = quality.repaired_payment_times(
        spark, make_tables(spark, paid_transactions=payments)
    )
    jakarta_time = datetime(2025, 5, 2, 0, 30)
    makassar_time = datetime(2025, 5, 2, 1, 30)
    assert collect_sorted_rows(repaired_df.drop("club", "usual_zone")) == [
        ("t3", None, jakarta_time, makassar_time, False),
        ("t4", "WITA", paid_at, makassar_time, True),
    ]
