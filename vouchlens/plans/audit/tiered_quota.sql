SELECT referral_id, tier, list_position
FROM @query(priority_positions)
QUALIFY tier = 1 OR list_position <= count(*) OVER () * 80 // 100
