WITH paid AS (
    SELECT DISTINCT referral_id, transaction_at
    FROM user_referrals JOIN paid_transactions USING (transaction_id)
    WHERE transaction_at IS NOT NULL
)
SELECT referral_id, transaction_at, l.id AS log_id, l.created_at AS log_at,
       coalesce(l.is_reward_granted, false) AS already_granted,
       (
           SELECT min(n.created_at) FROM user_referral_logs n
           WHERE n.user_referral_id = referral_id AND n.is_reward_granted
             AND n.created_at > transaction_at
       ) AS next_grant_at
FROM paid
LEFT JOIN user_referral_logs l
  ON l.user_referral_id = referral_id AND l.created_at <= transaction_at
QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY l.created_at DESC, l.id DESC) = 1
