SELECT referral_id, business_logic_reason, referral_at,
       (row_number() OVER (
           PARTITION BY business_logic_reason ORDER BY referral_at DESC NULLS LAST, referral_id
       ))::INTEGER AS queue_position,
       count(*) OVER (PARTITION BY business_logic_reason) AS backlog
FROM @query(classified_referrals)
WHERE NOT is_business_logic_valid
  AND referral_id NOT IN (SELECT referral_id FROM referral_reviews WHERE is_fraud IS NOT NULL)
QUALIFY queue_position <= 46
