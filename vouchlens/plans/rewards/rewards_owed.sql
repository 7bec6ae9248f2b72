WITH earned AS (
    SELECT *
    FROM @query(classified_referrals)
    LEFT JOIN @query(staff_labels) USING (referral_id)
    WHERE referrer_id IS NOT NULL AND label IS NOT TRUE AND successful AND paid AND new_type
        AND time_order AND same_month AND membership AND not_deleted
), last_words AS (
    SELECT user_referral_id, is_reward_granted AS stands
    FROM user_referral_logs WHERE is_reward_granted IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_referral_id ORDER BY created_at DESC NULLS FIRST, id DESC
    ) = 1
), grants AS (
    SELECT unnest([source_transaction_id, transaction_id]) AS payment, stands
    FROM user_referral_logs JOIN last_words USING (user_referral_id)
    LEFT JOIN user_referrals ON referral_id = user_referral_id
    WHERE is_reward_granted
)
SELECT referral_id, referrer_id, referrer_homeclub AS club, transaction_at AS earned_at,
       if(rewarded, num_reward_days, NULL) AS promised_days, transaction_id,
       if(transaction_id IN (SELECT payment FROM grants), 'taken_back', 'never_granted')
           AS grant_state
FROM earned
WHERE NOT EXISTS (FROM grants WHERE payment = transaction_id AND stands)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY referral_at, referral_id) = 1
