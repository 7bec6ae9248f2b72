SELECT referral_source, user_referral_status_id, count(*) AS referrals,
       count(update_id) AS from_updates
FROM @query(merge_referral_updates)
GROUP BY 1, 2
