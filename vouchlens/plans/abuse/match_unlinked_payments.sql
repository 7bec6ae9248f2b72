WITH unlinked AS (
    SELECT DISTINCT referral_id, referral_at, nullif(homeclub, '') AS club
    FROM user_referrals
    ANTI JOIN paid_transactions USING (transaction_id)
    LEFT JOIN @query(current_members) ON user_id = referrer_id
    WHERE transaction_id IS NOT NULL
), unclaimed AS (
    SELECT DISTINCT transaction_id, transaction_at, @strip(transaction_location) AS club
    FROM paid_transactions ANTI JOIN user_referrals USING (transaction_id)
)
SELECT referral_id, transaction_id AS suggested_transaction_id, transaction_at AS suggested_at,
       count(transaction_id) OVER (PARTITION BY referral_id) AS candidates
FROM unlinked
LEFT JOIN unclaimed
  ON unclaimed.club = unlinked.club
 AND transaction_at BETWEEN referral_at - INTERVAL 15 MINUTE AND referral_at + INTERVAL 15 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY referral_id
    ORDER BY abs(epoch_us(transaction_at) - epoch_us(referral_at)), transaction_at, transaction_id
) = 1
