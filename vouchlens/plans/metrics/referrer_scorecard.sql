WITH classified AS @query(classified_referrals),
violations AS (
    SELECT referrer_id, business_logic_reason AS top_invalid_reason
    FROM classified
    WHERE NOT is_business_logic_valid
    GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY referrer_id ORDER BY count(*) DESC, business_logic_reason
    ) = 1
)
SELECT referrer_id, referrer_homeclub AS club, count(*) AS referrals,
       count(DISTINCT referee_id) AS referees, count(*) FILTER (valid_1) AS passed,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid,
       invalid / referrals AS invalid_rate,
       sum(greatest(num_reward_days, 0))::BIGINT AS reward_days, top_invalid_reason,
       min(referral_at) AS first_at, max(referral_at) AS last_at
FROM classified LEFT JOIN violations USING (referrer_id)
WHERE referrer_id IS NOT NULL
GROUP BY referrer_id, club, top_invalid_reason
