WITH merged AS @query(merge_referral_updates),
earlier AS @query(classify_referrals),
later AS (WITH user_referrals AS (FROM merged) FROM @query(classify_referrals))
SELECT referral_id, earlier.business_logic_reason AS old_reason,
       later.business_logic_reason AS new_reason,
       CASE
           WHEN old_reason IS NULL THEN 'new'
           WHEN earlier.is_business_logic_valid > later.is_business_logic_valid THEN 'now_invalid'
           WHEN earlier.is_business_logic_valid < later.is_business_logic_valid THEN 'now_valid'
           ELSE 'reason_only'
       END AS change,
       update_id
FROM merged JOIN later USING (referral_id) LEFT JOIN earlier USING (referral_id)
WHERE old_reason IS DISTINCT FROM new_reason
