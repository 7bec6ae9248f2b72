SELECT business_logic_reason,
       coalesce(referral_source_category, 'Unknown') AS referral_source_category,
       count(*) AS referrals
FROM @query(classified_referrals)
GROUP BY 1, 2
