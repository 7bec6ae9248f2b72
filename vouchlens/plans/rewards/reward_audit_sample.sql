WITH numbered AS (
    SELECT referral_id, referrer_homeclub AS club, reward_granted_at, num_reward_days,
           (sum(num_reward_days) OVER (
               ORDER BY referrer_homeclub NULLS LAST, reward_granted_at, referral_id
           ) - num_reward_days + 1)::BIGINT AS first_day
    FROM @query(classified_referrals)
    WHERE granted AND num_reward_days > 0
), drawn AS (
    -- Each full hundred of a reward's days holds one drawn day, and the rest may hold another.
    SELECT *, (num_reward_days // 100 + len(list_filter(
        range(first_day, first_day + num_reward_days % 100), lambda day: day % 100 = 37
    )))::BIGINT AS hits
    FROM numbered
)
SELECT *, 100 * hits AS represented_days FROM drawn WHERE hits > 0
