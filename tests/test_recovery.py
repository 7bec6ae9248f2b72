"""Test that order-dependent jobs return correct results when shuffle output is lost mid-run."""

import pytest

from tests.support import assert_matches_specification, losing_shuffle_output
from vouchlens.catalog import all_jobs


@pytest.mark.parametrize(
    "name", ["referral_details", "referrer_velocity", "referral_rings"]
)
def test_results_are_unchanged_after_shuffle_output_loss(strained, odd, name):
    with losing_shuffle_output(strained, every=0.7):
        assert_matches_specification(all_jobs()[name](strained, odd), name, odd)
