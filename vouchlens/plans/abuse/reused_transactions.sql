SELECT referral_id, transaction_id, count(*) OVER rivals AS claims,
       count(DISTINCT referrer_id) OVER rivals AS referrers, row_number() OVER in_order AS claim_no,
       first_value(referral_id) OVER in_order AS first_referral_id,
       transaction_id IN (SELECT transaction_id FROM paid_transactions) AS payment_found
FROM (SELECT DISTINCT * FROM user_referrals WHERE transaction_id IS NOT NULL)
WINDOW rivals AS (PARTITION BY transaction_id),
       in_order AS (PARTITION BY transaction_id ORDER BY referral_at NULLS LAST, referral_id)
QUALIFY claims > 1
