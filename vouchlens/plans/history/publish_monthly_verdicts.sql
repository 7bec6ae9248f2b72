SELECT coalesce(@month(referral_at), 'unknown') AS referral_month, count(*) AS referrals,
       count(*) FILTER (is_business_logic_valid) AS valid, referrals - valid AS invalid,
       min(referral_at) AS first_at, max(referral_at) AS last_at
FROM @query(classified_referrals)
GROUP BY 1
