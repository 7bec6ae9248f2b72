-- The rules, applied to the including query's `cases`: enriched referrals with `paid_at`, and with
-- the `referral_clock` and `payment_clock` on which months and expiry days are read.
SELECT *, business_logic_reason LIKE 'valid%' AS is_business_logic_valid
FROM (
    SELECT *,
           coalesce(reward_value > 0, false) AS rewarded,
           coalesce(reward_value, 0) = 0 AS unrewarded,
           coalesce(@fold(referral_status) = 'berhasil', false) AS successful,
           coalesce(@fold(transaction_status) = 'paid', false) AS paid,
           coalesce(@fold(transaction_type) = 'new', false) AS new_type,
           coalesce(paid_at >= referral_at, false) AS time_order,
           coalesce(@month(payment_clock) = @month(referral_clock), false) AS same_month,
           coalesce(membership_expired_date::TIMESTAMP >= referral_clock,
                    membership_expired_date IS NULL) AS membership,
           is_deleted IS NOT TRUE AS not_deleted,
           reward_granted_at IS NOT NULL AS granted,
           rewarded AND successful AND paid AND new_type AND time_order AND same_month
               AND membership AND not_deleted AND granted AS valid_1,
           unrewarded AND coalesce(
               @fold(referral_status) IN ('menunggu', 'tidak berhasil'), false
           ) AS valid_2,
           rewarded AND NOT successful AS invalid_1,
           rewarded AND transaction_id IS NULL AS invalid_2,
           unrewarded AND paid AND time_order AS invalid_3,
           unrewarded AND successful AS invalid_4,
           coalesce(paid_at < referral_at, false) AS invalid_5,
           CASE
               WHEN valid_1 THEN 'valid_cond_1_all_checks_passed'
               WHEN valid_2 THEN 'valid_cond_2_pending_or_failed_no_reward'
               WHEN invalid_1 THEN 'invalid_cond_1_reward_positive_status_not_berhasil'
               WHEN invalid_2 THEN 'invalid_cond_2_reward_positive_no_transaction'
               WHEN invalid_3 THEN 'invalid_cond_3_no_reward_but_paid_transaction'
               WHEN invalid_4 THEN 'invalid_cond_4_berhasil_but_no_reward'
               WHEN invalid_5 THEN 'invalid_cond_5_transaction_before_referral'
               ELSE 'unknown_invalid_or_unmatched_rules'
           END AS business_logic_reason
    FROM cases
)
