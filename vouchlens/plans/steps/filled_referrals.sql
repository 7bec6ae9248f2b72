SELECT referral_id, referral_source_category, referrer_name, referrer_phone_number,
       referrer_homeclub, referee_name, referee_phone, referral_status, num_reward_days,
       transaction_status, transaction_location, transaction_type, reward_value
FROM @query(referral_details)
