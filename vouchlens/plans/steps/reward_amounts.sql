SELECT reward_text, reward_value, count(*) AS referrals
FROM @query(referral_reward_values)
GROUP BY 1, 2
