SELECT referral_id, referrer_id, referral_at, is_business_logic_valid, business_logic_reason
FROM @query(classified_referrals)
