SELECT referral_id, referral_zone, transaction_zone,
       @local(referral_at, referral_zone) AS referral_at,
       @local(transaction_at, transaction_zone) AS transaction_at,
       @jakarta(updated_at) AS updated_at, @jakarta(reward_granted_at) AS reward_granted_at
FROM (
    SELECT *, coalesce(timezone_homeclub, timezone_location, 'Asia/Jakarta') AS referral_zone,
           coalesce(timezone_transaction, 'Asia/Jakarta') AS transaction_zone
    FROM @query(enrich_referrals)
)
