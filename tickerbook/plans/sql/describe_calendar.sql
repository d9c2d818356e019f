-- Summary statistics of the window sessions.
WITH sessions AS (
    SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS session_no
    FROM range(DATE '2022-01-06', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
    WHERE dayofweek(d) BETWEEN 1 AND 5
      AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM exchange_holidays)
)
SELECT count(*) AS count, CAST(0 AS BIGINT) AS null_count,
    make_timestamp(CAST(round(CAST(sum(date - DATE '1970-01-01') AS DECIMAL(38, 0)) * 86400000000 / count(*)) AS BIGINT)) AS mean,
    min(date) AS min,
    max(CASE WHEN session_no = 1 + round((n - 1) * 0.25) THEN date END) AS q25,
    max(CASE WHEN session_no = 1 + round((n - 1) * 0.5) THEN date END) AS q50,
    max(CASE WHEN session_no = 1 + round((n - 1) * 0.75) THEN date END) AS q75,
    max(date) AS max
FROM (SELECT *, count(*) OVER () AS n FROM sessions)
