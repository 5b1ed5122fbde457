-- Payments with the facilities that have their code.
-- uses: clean_payments, active_facilities
SELECT row_id, p.facility_code, fm_id, fm_code, fm_name, fm_alt_name, fm_kana
FROM clean_payments p LEFT JOIN active_facilities USING (facility_code)
