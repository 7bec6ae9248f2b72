WITH chances AS (
    SELECT referrer_homeclub AS club, label,
           if(granted AND num_reward_days > 0, num_reward_days, 0) AS granted_days,
           coalesce(
               label::INTEGER,
               (count(*) FILTER (label) OVER reason + coalesce(avg(label::INTEGER) OVER (), 0))
                   / (count(label) OVER reason + 1)
           ) AS chance
    FROM @query(classified_referrals)
    LEFT JOIN @query(staff_labels) USING (referral_id)
    WINDOW reason AS (PARTITION BY business_logic_reason)
)
SELECT club, count(*) AS referrals, count(label) AS decided,
       count(*) FILTER (label) AS confirmed_fraud,
       sum(if(label, granted_days, 0))::BIGINT AS confirmed_days,
       sum(chance) AS expected_fraud, sum(chance * granted_days) AS expected_days
FROM chances
GROUP BY club
