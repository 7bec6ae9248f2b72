(WITH profiled AS (FROM user_referrals)
 SELECT 'user_referrals' AS "table", * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM user_referral_statuses)
 SELECT 'user_referral_statuses', * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM referral_rewards)
 SELECT 'referral_rewards', * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM user_referral_logs)
 SELECT 'user_referral_logs', * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM paid_transactions)
 SELECT 'paid_transactions', * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM user_logs) SELECT 'user_logs', * FROM @query(column_profile))
UNION ALL
(WITH profiled AS (FROM lead_logs) SELECT 'lead_logs', * FROM @query(column_profile))
