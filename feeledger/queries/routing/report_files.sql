-- Each recipient's lines and the file name that its labels suggest.
-- uses: recipient_lines
SELECT *, count(*) OVER (PARTITION BY base_name) > 1 AS name_shared
FROM (
    SELECT
        audience, area_code, position_code, branch_name, district_name,
        replace(min(label) FILTER (line_no = 1), ' ', '_') || '.xlsx' AS base_name,
        count(*) AS n_lines
    FROM recipient_lines GROUP BY ALL
)
