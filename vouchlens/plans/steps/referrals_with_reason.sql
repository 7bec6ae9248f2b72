SELECT referral_id, referral_at, referral_status, reward_value, transaction_id,
       transaction_status, transaction_at, business_logic_reason
FROM @query(classified_referrals)
WHERE business_logic_reason = 'valid_cond_1_all_checks_passed'
