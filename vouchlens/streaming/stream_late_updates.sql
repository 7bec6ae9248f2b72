SELECT extracted_on, count(*) AS delivered, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (updated_at IS NULL) AS undated,
       count(DISTINCT update_id) FILTER (extracted_on - updated_at::DATE > 1) AS late,
       max(extracted_on - updated_at::DATE)::INTEGER AS max_delay_days
FROM referral_updates
GROUP BY 1
