SELECT 'none' AS missing_table, * FROM @query(verdict_counts)
UNION ALL (
    WITH user_referral_statuses AS (FROM user_referral_statuses LIMIT 0)
    SELECT 'user_referral_statuses', * FROM @query(verdict_counts)
)
UNION ALL (
    WITH referral_rewards AS (FROM referral_rewards LIMIT 0)
    SELECT 'referral_rewards', * FROM @query(verdict_counts)
)
UNION ALL (
    WITH user_referral_logs AS (FROM user_referral_logs LIMIT 0)
    SELECT 'user_referral_logs', * FROM @query(verdict_counts)
)
UNION ALL (
    WITH paid_transactions AS (FROM paid_transactions LIMIT 0)
    SELECT 'paid_transactions', * FROM @query(verdict_counts)
)
UNION ALL (
    WITH user_logs AS (FROM user_logs LIMIT 0)
    SELECT 'user_logs', * FROM @query(verdict_counts)
)
UNION ALL (
    WITH lead_logs AS (FROM lead_logs LIMIT 0)
    SELECT 'lead_logs', * FROM @query(verdict_counts)
)
