-- Summary lines with the positions that cover their facility.
-- uses: payment_summary, current_territory
SELECT * FROM payment_summary JOIN current_territory USING (facility_code)
WHERE area_code IS NOT NULL AND position_code IS NOT NULL
