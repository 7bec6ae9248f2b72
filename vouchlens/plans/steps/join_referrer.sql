SELECT referral_id, referrer_id, referrer_name, referrer_phone_number, referrer_homeclub,
       timezone_homeclub, membership_expired_date, is_deleted
FROM @query(enrich_referrals)
