-- The lines after all corrections, with the columns of the raw payments.
-- uses: merge_corrections
SELECT *, NULL::TIMESTAMPTZ AS submitted_at, NULL::TIMESTAMPTZ AS received_at FROM merge_corrections
