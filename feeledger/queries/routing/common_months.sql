-- The valid months that both snapshots have.
SELECT yearmon FROM territory WHERE regexp_full_match(yearmon, '[0-9]{4}(0[1-9]|1[0-2])')
INTERSECT
SELECT yearmon FROM staff
