-- Trading sessions from 2020-01-01 through 2026-12-31, numbered.
SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS session_no
FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
WHERE dayofweek(d) BETWEEN 1 AND 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM exchange_holidays)
