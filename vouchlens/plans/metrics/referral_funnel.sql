SELECT @month(referral_at) AS referral_month, referral_source_category, count(*) AS referrals,
       count(transaction_id) AS with_transaction, count(*) FILTER (c.paid) AS paid,
       count(*) FILTER (c.paid AND c.successful) AS successful,
       count(*) FILTER (c.paid AND c.successful AND c.granted) AS granted,
       median(epoch_us(transaction_at) - epoch_us(referral_at)) FILTER (c.paid AND time_order) / 1e6
           AS median_seconds_to_pay
FROM @query(classified_referrals) c
GROUP BY 1, 2
