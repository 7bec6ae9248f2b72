WITH decided AS (
    SELECT referral_id, list(is_fraud ORDER BY reviewed_at, review_id) AS said
    FROM referral_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY referral_id
), counted AS (
    SELECT business_logic_reason, count(*) AS decided_again,
           count(*) FILTER (said[1] AND said[-1]) AS stayed_fraud,
           count(*) FILTER (said[1] AND NOT said[-1]) AS cleared_later,
           count(*) FILTER (NOT said[1] AND said[-1]) AS caught_later,
           count(*) FILTER (NOT said[1] AND NOT said[-1]) AS stayed_clear,
           avg((said[1] != said[-1])::INTEGER) AS reversal_rate,
           avg(said[1]::INTEGER) AS p, avg(said[-1]::INTEGER) AS q
    FROM @query(classify_referrals)
    JOIN decided USING (referral_id)
    WHERE len(said) > 1
    GROUP BY 1
)
SELECT * EXCLUDE (p, q), 1 - reversal_rate / nullif(p * (1 - q) + q * (1 - p), 0) AS kappa
FROM counted
