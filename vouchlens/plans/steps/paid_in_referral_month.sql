SELECT referral_id, referral_at, transaction_at, time_order AND same_month AS same_month_after
FROM @query(classified_referrals)
