WITH amounts AS (
    SELECT id, reward_value AS reward_text, try_cast(
        if(
            regexp_full_match(@strip(reward_value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            @strip(reward_value),
            regexp_extract(reward_value, '[+-]?(\d+(\.\d+)?|\.\d+)')
        ) AS DOUBLE
    ) AS amount
    FROM referral_rewards
)
SELECT DISTINCT referral_id, reward_text, if(isfinite(amount), amount, NULL) AS reward_value,
       try_cast(trunc(amount) AS INTEGER) AS num_reward_days
FROM user_referrals
LEFT JOIN amounts ON id = referral_reward_id
