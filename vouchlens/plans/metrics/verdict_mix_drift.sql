WITH months AS (
    SELECT date_trunc('month', referral_at) AS first_day, count(*) AS referrals,
           histogram(regexp_extract(business_logic_reason, '^\D+\d|^unknown')) AS counts
    FROM @query(classified_referrals)
    WHERE referral_at IS NOT NULL
    GROUP BY 1
), shares AS (
    SELECT first_day, referrals, reason, (coalesce(counts[reason], 0) + 1) / (referrals + 8) AS part
    FROM (
        SELECT *, unnest([
            'valid_cond_1', 'valid_cond_2', 'invalid_cond_1', 'invalid_cond_2', 'invalid_cond_3',
            'invalid_cond_4', 'invalid_cond_5', 'unknown'
        ]) AS reason
        FROM months
    )
)
SELECT @month(p.first_day) AS referral_month, p.referrals, q.referrals AS previous_referrals,
       sum((p.part - q.part) * ln(p.part / q.part)) AS drift
FROM shares p
JOIN shares q ON q.reason = p.reason AND q.first_day + INTERVAL 1 MONTH = p.first_day
GROUP BY 1, 2, 3
