SELECT business_logic_reason, hidden_rule, count(*) AS referrals,
       count(DISTINCT referrer_id) AS referrers, count(*) / any_value(total) AS share
FROM (
    SELECT business_logic_reason, referrer_id, COLUMNS('^invalid_\d$'),
           count(*) OVER (PARTITION BY business_logic_reason) AS total
    FROM @query(classified_referrals)
)
UNPIVOT (matches FOR hidden_rule IN (invalid_1, invalid_2, invalid_3, invalid_4, invalid_5))
WHERE matches AND NOT starts_with(business_logic_reason, replace(hidden_rule, '_', '_cond_'))
GROUP BY 1, 2
