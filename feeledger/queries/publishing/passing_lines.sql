-- The raw lines of the files that pass the gate.
-- uses: quality_gate
SELECT * FROM raw_payments WHERE source_file IN (SELECT source_file FROM quality_gate WHERE passed)
