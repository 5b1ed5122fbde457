-- Raw payment lines with their nine cells typed.
SELECT
    row_id, source_file, sheet_row, submitted_at, received_at,
    nullif(lpad(payee_code, greatest(length(payee_code), 6)::INT, '0'), '000000') AS payee_code,
    nullif(payee_name, '') AS payee_name,
    nullif(facility_code, '') AS facility_code,
    nullif(facility_name, '') AS facility_name,
    nullif(department, '') AS department,
    nullif(title, '') AS title,
    nullif(category, '') AS category,
    coalesce(try_cast(
        regexp_extract(amount, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT
    ), 0) AS amount,
    coalesce(try_cast(
        regexp_extract(reported_count, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS INT
    ), 0) AS reported_count
FROM raw_payments
