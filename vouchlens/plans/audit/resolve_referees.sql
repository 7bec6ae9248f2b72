WITH members AS @query(current_members)
SELECT DISTINCT referral_id, referee_id,
       CASE
           WHEN referee_id IS NULL THEN 'missing'
           WHEN m.user_id IS NOT NULL THEN if(l.lead_id IS NULL, 'member', 'both')
           ELSE if(l.lead_id IS NULL, 'unknown', 'lead')
       END AS referee_kind,
       m.name AS member_name, m.homeclub AS member_homeclub, m.is_deleted AS member_is_deleted,
       l.source_category AS lead_category, l.current_status AS lead_status,
       m.homeclub = referrer.homeclub AS same_club
FROM user_referrals
LEFT JOIN members m ON m.user_id = referee_id
LEFT JOIN members referrer ON referrer.user_id = referrer_id
LEFT JOIN @query(current_leads) l ON l.lead_id = referee_id
