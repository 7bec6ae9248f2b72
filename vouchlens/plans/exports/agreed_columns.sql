-- Each file's name with the columns that it should have.
SELECT 'user_referrals.csv', list(column_name) FROM (DESCRIBE user_referrals)
UNION ALL SELECT 'user_referral_logs.csv', list(column_name) FROM (DESCRIBE user_referral_logs)
UNION ALL SELECT 'referral_rewards.csv', list(column_name) FROM (DESCRIBE referral_rewards)
UNION ALL SELECT 'paid_transactions.csv', list(column_name) FROM (DESCRIBE paid_transactions)
UNION ALL SELECT 'user_logs.csv', list(column_name) FROM (DESCRIBE user_logs)
UNION ALL SELECT 'lead_log.csv', list(column_name) FROM (DESCRIBE lead_logs)
UNION ALL
SELECT 'user_referral_statuses.csv', list(column_name) FROM (DESCRIBE user_referral_statuses)
