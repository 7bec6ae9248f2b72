SELECT row_number() OVER (ORDER BY c.referral_at NULLS LAST, referral_id) AS referral_details_id,
       referral_id, referral_source,
       coalesce(referral_source_category, 'Unknown') AS referral_source_category,
       t.referral_at, referrer_id, coalesce(referrer_name, '') AS referrer_name,
       coalesce(referrer_phone_number, '') AS referrer_phone_number,
       coalesce(referrer_homeclub, '') AS referrer_homeclub,
       referee_id, referee_name, referee_phone,
       coalesce(referral_status, 'Unknown') AS referral_status,
       coalesce(num_reward_days, 0) AS num_reward_days,
       transaction_id, coalesce(transaction_status, '') AS transaction_status, t.transaction_at,
       coalesce(transaction_location, '') AS transaction_location,
       coalesce(transaction_type, '') AS transaction_type, t.updated_at, t.reward_granted_at,
       is_business_logic_valid, business_logic_reason, coalesce(reward_value, 0) AS reward_value
FROM @query(classified_referrals) c
JOIN @query(localize_referral_times) t USING (referral_id)
