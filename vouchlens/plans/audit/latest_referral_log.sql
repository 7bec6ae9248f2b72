SELECT user_referral_id, id, source_transaction_id, created_at, is_reward_granted,
       if(is_reward_granted, created_at, NULL) AS reward_granted_at,
       count(*) OVER (PARTITION BY user_referral_id) AS logs
FROM user_referral_logs
WHERE user_referral_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_referral_id ORDER BY created_at DESC NULLS FIRST, id DESC
) = 1
