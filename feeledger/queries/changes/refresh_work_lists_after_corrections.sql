-- The records behind each name that is ambiguous once all corrections have been applied.
-- uses: match_candidates_over_corrected_lines
SELECT * FROM match_candidates_over_corrected_lines
