SELECT referral_id, referee_id, member_name, member_homeclub, member_is_deleted
FROM @query(resolve_referees)
