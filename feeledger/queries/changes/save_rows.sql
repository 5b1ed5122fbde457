-- The facility master after its edits.
WITH winners AS (
    SELECT * FROM facility_edits WHERE facility_id <> 0
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT m.*, 'kept' AS outcome, NULL::BIGINT AS edit_id
FROM facility_master m ANTI JOIN winners w ON w.facility_id = m.facility_id
UNION ALL
SELECT w.* EXCLUDE (edit_id, edited_at), 'updated', edit_id
FROM facility_master m JOIN winners w ON w.facility_id = m.facility_id
UNION ALL
SELECT
    (SELECT coalesce(max(facility_id), 0) FROM facility_master)
        + row_number() OVER (ORDER BY edit_id),
    * EXCLUDE (edit_id, edited_at, facility_id), 'inserted', edit_id
FROM (SELECT DISTINCT * FROM facility_edits WHERE coalesce(facility_id, 0) = 0)
