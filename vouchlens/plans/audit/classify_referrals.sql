SELECT referral_id, is_business_logic_valid, business_logic_reason
FROM @query(classified_referrals)
