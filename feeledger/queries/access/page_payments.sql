-- Places 1001 to 1500 of the payments by descending amount.
-- uses: clean_payments
SELECT
    row_number() OVER (ORDER BY amount DESC, row_id) AS row_no,
    row_id, payee_code, payee_name, category, amount,
    count(*) OVER () AS total_rows, ceil(total_rows / 500)::BIGINT AS total_pages
FROM clean_payments
QUALIFY row_no BETWEEN 1001 AND 1500
