SELECT DISTINCT referral_id, transaction_at, referral_at
FROM user_referrals LEFT JOIN paid_transactions USING (transaction_id)
ORDER BY transaction_at DESC NULLS LAST, referral_at DESC NULLS LAST, referral_id
LIMIT 46
