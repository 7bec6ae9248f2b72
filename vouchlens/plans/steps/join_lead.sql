SELECT DISTINCT referral_id, referee_id, source_category AS lead_category,
       preferred_location AS lead_location, current_status AS lead_status, timezone_location
FROM user_referrals LEFT JOIN @query(current_leads) ON lead_id = referee_id
