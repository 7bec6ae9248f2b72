WITH cases AS (
    SELECT e.*, referral_zone, e.transaction_at AS paid_at, t.referral_at AS referral_clock,
           @local(e.transaction_at, referral_zone) AS payment_clock
    FROM @query(enrich_referrals) e
    JOIN @query(localize_referral_times) t USING (referral_id)
)
SELECT referral_id, referral_zone, utc.business_logic_reason AS utc_reason,
       wall.business_logic_reason AS local_reason
FROM @query(fraud_rules) wall
JOIN @query(classify_referrals) utc USING (referral_id)
WHERE utc_reason != local_reason
