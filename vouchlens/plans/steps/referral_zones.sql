SELECT referral_id, timezone_homeclub, timezone_location, timezone_transaction, referral_zone,
       transaction_zone
FROM @query(enrich_referrals) JOIN @query(localize_referral_times) USING (referral_id)
