WITH timed AS (
    SELECT * FROM @query(referral_versions)
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY referral_id, updated_at ORDER BY update_id DESC NULLS LAST
    ) = 1
), starts AS (
    SELECT * FROM timed
    WINDOW w AS (PARTITION BY referral_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
         OR user_referral_status_id IS DISTINCT FROM lag(user_referral_status_id) OVER w
)
SELECT referral_id, row_number() OVER w AS version, user_referral_status_id,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY referral_id ORDER BY updated_at)
