SELECT (3 - bit_count(grouping(local_month, club, category)))::INTEGER AS depth,
       local_month, club, category, count(*) AS referrals,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid,
       count(DISTINCT referrer_id) AS referrers,
       sum(if(is_business_logic_valid, 0, greatest(num_reward_days, 0)))::BIGINT
           AS invalid_reward_days
FROM (
    SELECT *, coalesce(@month(referral_at), 'unknown') AS local_month, referrer_homeclub AS club,
           referral_source_category AS category
    FROM @query(referral_details)
)
GROUP BY ROLLUP (local_month, club, category)
HAVING count(*) > 0
