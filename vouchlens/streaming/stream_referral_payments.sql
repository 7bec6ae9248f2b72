SELECT DISTINCT referral_id, r.transaction_id, referral_at, transaction_at,
       CASE
           WHEN transaction_at IS NULL THEN 'no_payment'
           WHEN transaction_at < referral_at THEN 'paid_before'
           ELSE 'paid_after'
       END AS outcome
FROM user_referrals r
LEFT JOIN paid_transactions p
  ON p.transaction_id = r.transaction_id
 AND transaction_at BETWEEN referral_at - INTERVAL 24 HOUR AND referral_at + INTERVAL 31 DAY
WHERE r.transaction_id IS NOT NULL AND referral_at IS NOT NULL
