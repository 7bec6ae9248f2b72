SELECT referral_id, tier, transaction_at, referral_at, row_number() OVER (
    ORDER BY tier, ranked_payment_at DESC NULLS LAST, referral_at DESC NULLS LAST, referral_id
) AS list_position
FROM @query(classified_referrals)
