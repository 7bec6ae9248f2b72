"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import read_rows, collect_sorted_rows, run_sql, sample_folder
from vouchlens.plans import sketches
from vouchlens.specs import expand_macros, load_specification


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request):
    name = request.param
    return sample_folder("sf0.1") if name == "large" else request.getfixturevalue(name)


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_profile_catalog(spark, folder):
    exact = collect_sorted_rows(
        run_sql(load_specification("profile_catalog"), folder).drop_columns("dtype")
    )
    estimated = collect_sorted_rows(sketches.approx_profile_catalog(spark, folder))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for (*_, row_count, null_count, estimate), (*_, distinct_count) in zip(
        estimated, exact
    ):
        assert is_near(estimate, distinct_count) and estimate <= row_count - null_count


def test_approx_heavy_keys(spark, folder):
    reported = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_heavy_keys(spark, folder))
    }
    for key_column in (
        "user_referrals.referrer_id",
        "user_referrals.referee_phone",
        "user_referral_logs.user_referral_id",
        "user_logs.user_id",
    ):
        table, column = key_column.split(".")
        counts = Counter(
            row[column] for row in read_rows(folder, table) if row[column] is not None
        )
        total = counts.total()
        for value, count in counts.items():
            if (key_column, value) in reported:
                estimate, reported_total = reported.pop((key_column, value))
                assert count >= 0.004 * total and reported_total == total
                assert abs(estimate - count) <= 0.001 * total
            else:
                assert count < 0.005 * total
    assert not reported


def test_approx_payment_lag(spark, folder):
    sql = """
        SELECT club, list(lag ORDER BY lag) FROM (
            SELECT DISTINCT referral_id, @strip(transaction_location) AS club,
                   floor((epoch_us(transaction_at) - epoch_us(referral_at)) / 1000) AS lag
            FROM user_referrals JOIN paid_transactions USING (transaction_id)
        ) WHERE lag IS NOT NULL GROUP BY club"""
    lags_by_club = dict(collect_sorted_rows(run_sql(expand_macros(sql), folder)))
    for club, count, min_lag, *quantiles, max_lag in collect_sorted_rows(
        sketches.approx_payment_lag(spark, folder)
    ):
        lags = lags_by_club.pop(club)
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags, value) + 1
            max_rank = bisect_right(lags, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not lags_by_club


def test_approx_rolling_referees(spark, folder):
    sql = """
        SELECT DISTINCT club, day, count(*) OVER (PARTITION BY club, day),
               count(DISTINCT referee_id) OVER (calendar RANGE INTERVAL 29 DAY PRECEDING),
               count(DISTINCT referee_id) OVER calendar
        FROM (
            SELECT referrer_homeclub AS club, referral_at::DATE AS day, referee_id
            FROM @query(enrich_referrals) WHERE referral_at IS NOT NULL AND referee_id IS NOT NULL
        ) WINDOW calendar AS (PARTITION BY club ORDER BY day)"""
    exact = collect_sorted_rows(run_sql(expand_macros(sql), folder))
    estimated = collect_sorted_rows(sketches.approx_rolling_referees(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        all(map(is_near, estimated_row[3:], exact_row[3:]))
        for estimated_row, exact_row in zip(estimated, exact)
    )
