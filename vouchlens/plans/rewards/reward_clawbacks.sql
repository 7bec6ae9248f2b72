SELECT referral_id, referrer_id, referrer_homeclub AS club, reward_granted_at, num_reward_days,
       business_logic_reason,
       CASE
           WHEN label THEN 'confirmed_fraud'
           WHEN @fold(transaction_status) IN ('refunded', 'void') THEN 'payment_reversed'
           WHEN label IS NULL AND NOT is_business_logic_valid THEN 'invalid_verdict'
       END AS cause
FROM @query(classified_referrals)
LEFT JOIN @query(staff_labels) USING (referral_id)
WHERE granted AND num_reward_days > 0 AND cause IS NOT NULL
