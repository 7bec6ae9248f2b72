SELECT DISTINCT referral_id, reward_granted_at
FROM user_referrals LEFT JOIN @query(latest_referral_log) ON user_referral_id = referral_id
