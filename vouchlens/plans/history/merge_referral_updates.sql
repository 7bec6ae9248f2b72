SELECT *
FROM @query(referral_versions)
QUALIFY row_number() OVER (
    PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST
) = 1
