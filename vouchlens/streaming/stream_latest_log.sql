SELECT user_referral_id, id, created_at, is_reward_granted, logs, (
    SELECT count(*) FROM user_referral_logs g
    WHERE g.user_referral_id = l.user_referral_id AND g.is_reward_granted
) AS grants
FROM @query(latest_referral_log) l
