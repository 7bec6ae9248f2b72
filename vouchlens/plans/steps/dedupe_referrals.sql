SELECT r.*, transaction_at
FROM user_referrals r LEFT JOIN paid_transactions USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY referral_id ORDER BY transaction_at DESC NULLS LAST, referral_at DESC NULLS LAST
) = 1
