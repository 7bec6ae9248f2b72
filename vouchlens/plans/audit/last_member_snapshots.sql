SELECT * FROM user_logs
WHERE user_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY user_id)
