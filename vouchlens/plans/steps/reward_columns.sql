SELECT referral_id, reward_value, num_reward_days, reward_granted_at
FROM @query(referral_reward_values)
LEFT JOIN @query(latest_referral_log) ON user_referral_id = referral_id
