SELECT * EXCLUDE (reward_granted_at, logs) FROM @query(latest_referral_log)
