SELECT referral_id, failed_test, (count(*) OVER (PARTITION BY referral_id))::INTEGER AS failed_tests
FROM @query(classified_referrals)
UNPIVOT (passes FOR failed_test IN (
    rewarded, successful, paid, new_type, time_order, same_month, membership, not_deleted, granted
))
WHERE NOT passes AND business_logic_reason = 'unknown_invalid_or_unmatched_rules'
