SELECT referral_id, referrer_homeclub AS club, @month(t.referral_at) AS local_month, tier,
       row_number() OVER (
           PARTITION BY club, local_month
           ORDER BY tier, ranked_payment_at DESC NULLS LAST, c.referral_at DESC NULLS LAST,
                    referral_id
       ) AS list_position
FROM @query(classified_referrals) c
JOIN @query(localize_referral_times) t USING (referral_id)
QUALIFY tier = 1 OR list_position <= 46
