SELECT d.*
FROM @query(referral_details) d
JOIN @query(priority_positions) USING (referral_id)
WHERE tier = 1 OR list_position <= 46
