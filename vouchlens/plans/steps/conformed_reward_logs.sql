SELECT id, user_referral_id AS referral_id, created_at, is_reward_granted,
       NULL::TIMESTAMP AS reward_granted_at
FROM user_referral_logs
