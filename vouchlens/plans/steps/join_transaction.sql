SELECT DISTINCT referral_id, transaction_id, transaction_status, transaction_at,
       transaction_location, timezone_transaction, transaction_type, payment_found
FROM user_referrals
LEFT JOIN (SELECT *, true AS payment_found FROM paid_transactions) USING (transaction_id)
