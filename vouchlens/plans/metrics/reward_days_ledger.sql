SELECT *, (sum(reward_days) OVER to_date)::BIGINT AS running_days,
       (sum(invalid_days) OVER to_date)::BIGINT AS running_invalid_days
FROM (
    SELECT referrer_homeclub AS club, strftime(@jakarta(reward_granted_at), '%Y-%m') AS grant_month,
           count(*) AS grants, sum(num_reward_days)::BIGINT AS reward_days,
           sum(if(is_business_logic_valid, 0, num_reward_days))::BIGINT AS invalid_days
    FROM @query(classified_referrals)
    WHERE granted AND num_reward_days > 0
    GROUP BY 1, 2
)
WINDOW to_date AS (PARTITION BY club ORDER BY grant_month)
