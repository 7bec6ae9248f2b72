SELECT *, fraud / nullif(labelled, 0) AS fraud_rate,
       fraud / nullif(sum(fraud) OVER (), 0) AS share_of_fraud
FROM (
    SELECT business_logic_reason, count(*) AS referrals, count(label) AS labelled,
           count(*) FILTER (label) AS fraud
    FROM @query(classify_referrals)
    LEFT JOIN @query(staff_labels) USING (referral_id)
    GROUP BY 1
)
