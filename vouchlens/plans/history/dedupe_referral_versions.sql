SELECT referral_id, update_id, referral_at, transaction_id, transaction_at,
       user_referral_status_id, count(*) OVER (PARTITION BY referral_id) AS versions
FROM @query(referral_versions)
LEFT JOIN (SELECT DISTINCT * FROM paid_transactions) USING (transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY referral_id
    ORDER BY transaction_at DESC NULLS LAST, referral_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
