SELECT DISTINCT referral_id, referral_reward_id, reward_text, reward_value, num_reward_days
FROM user_referrals JOIN @query(referral_reward_values) USING (referral_id)
