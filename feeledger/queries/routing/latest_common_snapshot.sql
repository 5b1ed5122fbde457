-- The latest common month up to July 2013.
-- uses: common_months
SELECT
    yearmon,
    (SELECT count(*) FROM territory t WHERE t.yearmon = m.yearmon) AS territory_rows,
    (SELECT count(*) FROM staff s WHERE s.yearmon = m.yearmon) AS staff_rows,
    date_diff('month', strptime(yearmon, '%Y%m'), DATE '2013-07-01')::INT AS months_back
FROM (SELECT max(yearmon) AS yearmon FROM common_months WHERE yearmon <= '201307') m
