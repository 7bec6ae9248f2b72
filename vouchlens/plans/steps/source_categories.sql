SELECT referral_id, referral_source, referral_source_category FROM @query(enrich_referrals)
