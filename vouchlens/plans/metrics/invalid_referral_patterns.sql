WITH referrals AS (
    SELECT c.*, referral_reward_id, NOT is_business_logic_valid AS is_invalid
    FROM @query(classified_referrals) c
    JOIN (SELECT DISTINCT referral_id, referral_reward_id FROM user_referrals) USING (referral_id)
), matches AS (
    SELECT DISTINCT referral_id, is_invalid,
           if(mask & 1 > 0, referral_source, NULL) AS referral_source,
           if(mask & 2 > 0, referrer_homeclub, NULL) AS referrer_homeclub,
           if(mask & 4 > 0, transaction_location, NULL) AS transaction_location,
           if(mask & 8 > 0, transaction_type, NULL) AS transaction_type,
           if(mask & 16 > 0, referral_reward_id, NULL) AS referral_reward_id
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM referrals)
), patterns AS (
    SELECT * EXCLUDE (referral_id, is_invalid), count(*) AS referrals,
           count(*) FILTER (is_invalid) AS invalid
    FROM matches
    WHERE coalesce(referral_source, referrer_homeclub, transaction_location, transaction_type,
                   referral_reward_id::VARCHAR) IS NOT NULL
    GROUP BY ALL
)
SELECT *, invalid / referrals / (SELECT avg(is_invalid::INTEGER) FROM referrals) AS lift
FROM patterns
WHERE invalid >= 1 AND invalid * 100 >= (SELECT count(*) FROM referrals WHERE is_invalid)
