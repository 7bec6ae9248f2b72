-- Enriched referrals with every test, rule and verdict, and with their place in the tiers.
WITH cases AS (
    SELECT e.*, num_reward_days, transaction_at AS paid_at,
           referral_at AS referral_clock, transaction_at AS payment_clock
    FROM @query(enrich_referrals) e
    JOIN @query(referral_reward_values) USING (referral_id)
)
SELECT *, CASE WHEN valid_1 THEN 1 WHEN valid_2 THEN 2 ELSE 3 END AS tier,
       if(tier < 3, transaction_at, NULL) AS ranked_payment_at
FROM @query(fraud_rules)
