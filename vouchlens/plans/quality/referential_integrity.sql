WITH referrals AS (SELECT DISTINCT * FROM user_referrals),
checked(link, key, found) AS (
    SELECT 'user_referral_status_id', user_referral_status_id::VARCHAR,
           user_referral_status_id IN (SELECT id FROM user_referral_statuses) FROM referrals
    UNION ALL
    SELECT 'referral_reward_id', referral_reward_id::VARCHAR,
           referral_reward_id IN (SELECT id FROM referral_rewards) FROM referrals
    UNION ALL
    SELECT 'transaction_id', transaction_id,
           transaction_id IN (SELECT transaction_id FROM paid_transactions) FROM referrals
    UNION ALL
    SELECT 'referrer_id', referrer_id, referrer_id IN (SELECT user_id FROM user_logs) FROM referrals
    UNION ALL
    SELECT 'referee_id', referee_id,
           referee_id IN (SELECT user_id FROM user_logs UNION SELECT lead_id FROM lead_logs)
    FROM referrals
    UNION ALL
    SELECT 'user_referral_id', user_referral_id,
           user_referral_id IN (SELECT referral_id FROM referrals) FROM user_referral_logs
    UNION ALL
    SELECT 'source_transaction_id', source_transaction_id,
           source_transaction_id IN (SELECT transaction_id FROM paid_transactions)
    FROM user_referral_logs
)
SELECT l.link, count(c.link) AS num_rows, count(c.link) - count(key) AS null_rows,
       count(key) FILTER (found) AS resolved_rows,
       count(key) FILTER (found IS NOT TRUE) AS dangling_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS dangling_keys
FROM unnest([
    'user_referral_status_id', 'referral_reward_id', 'transaction_id', 'referrer_id', 'referee_id',
    'user_referral_id', 'source_transaction_id'
]) l(link)
LEFT JOIN checked c ON c.link = l.link
GROUP BY l.link
