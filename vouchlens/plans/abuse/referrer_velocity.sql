WITH timed AS (
    SELECT DISTINCT referral_id, referrer_id, epoch_us(referral_at) AS micros,
           nullif(lower(referee_phone), '') AS phone
    FROM user_referrals
    WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
)
SELECT referral_id, referrer_id,
       count(*) OVER (timeline RANGE 3_599_999_999 PRECEDING) AS last_hour,
       count(*) OVER (timeline RANGE 86_399_999_999 PRECEDING) AS last_day,
       count(*) OVER (timeline RANGE 2_591_999_999_999 PRECEDING) AS last_30_days,
       count(DISTINCT phone) OVER (timeline RANGE 86_399_999_999 PRECEDING) AS phones_last_day,
       (micros - lag(micros) OVER (PARTITION BY referrer_id ORDER BY micros, referral_id))
           // 1000000 AS seconds_since_previous
FROM timed
WINDOW timeline AS (PARTITION BY referrer_id ORDER BY micros)
