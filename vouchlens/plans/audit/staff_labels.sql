SELECT referral_id, arg_max(is_fraud, (reviewed_at, review_id)) AS label
FROM referral_reviews
WHERE is_fraud IS NOT NULL
GROUP BY referral_id
