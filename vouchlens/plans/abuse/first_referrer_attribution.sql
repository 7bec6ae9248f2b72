SELECT referee_id, referral_id, referrer_id, referral_at, count(*) OVER person AS claims,
       count(DISTINCT referrer_id) OVER person - 1 AS rival_referrers,
       count(if(reward_value > 0 AND place > 1, 1, NULL)) OVER person AS surplus_rewards
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY referee_id ORDER BY referral_at NULLS LAST, referral_id
    ) AS place
    FROM (SELECT DISTINCT * FROM user_referrals WHERE referrer_id != referee_id)
    JOIN @query(referral_reward_values) USING (referral_id)
)
WINDOW person AS (PARTITION BY referee_id)
QUALIFY place = 1
