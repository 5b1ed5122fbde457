-- The facility master in the shape of the facility directory.
SELECT
    facility_id::VARCHAR AS facility_id, code_prefix, code_suffix, name, kana AS reading,
    coalesce(deleted_on, 0)::BIGINT AS deleted_on, 0 AS bed_count, NULL::VARCHAR AS phone,
    false AS is_public
FROM facility_master
