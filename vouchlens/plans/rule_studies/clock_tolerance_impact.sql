WITH cases AS (
    SELECT *, if(
               epoch_us(referral_at) - epoch_us(transaction_at)
                   BETWEEN 0 AND tolerance_seconds::BIGINT * 1000000,
               referral_at, transaction_at
           ) AS paid_at,
           referral_at AS referral_clock, paid_at AS payment_clock
    FROM (SELECT *, unnest([1, 60, 3600]) AS tolerance_seconds FROM @query(enrich_referrals))
)
SELECT tolerance_seconds, strict.business_logic_reason AS old_reason,
       lenient.business_logic_reason AS new_reason, count(*) AS referrals
FROM @query(fraud_rules) lenient
JOIN @query(classify_referrals) strict USING (referral_id)
GROUP BY ALL
