-- Every window session paired with every universe ticker.
WITH sessions AS (
    SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS session_no
    FROM range(DATE '2022-01-06', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
    WHERE dayofweek(d) BETWEEN 1 AND 5
      AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM exchange_holidays)
),
first_session AS (SELECT min(date) AS d FROM sessions),
clean_changes_dash AS (
    SELECT effective_date, added_ticker, added_security, removed_ticker, removed_security, reason FROM (
        SELECT *, row_number() OVER (
            PARTITION BY effective_date, added_ticker, removed_ticker
            ORDER BY added_security ASC NULLS LAST, removed_security ASC NULLS LAST, reason ASC NULLS LAST) AS rn
        FROM (
            SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS effective_date,
                nullif(replace(regexp_replace(added_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS added_ticker,
                regexp_replace(added_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS added_security,
                nullif(replace(regexp_replace(removed_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS removed_ticker,
                regexp_replace(removed_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS removed_security,
                regexp_replace(reason, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS reason
            FROM index_changes
        ) WHERE effective_date IS NOT NULL
    ) WHERE rn = 1
),
in_window AS (
    SELECT * FROM clean_changes_dash WHERE effective_date >= (SELECT d FROM first_session)
),
bounds AS (
    SELECT added_ticker AS ticker, effective_date AS added_date, CAST(NULL AS DATE) AS removed_date FROM in_window WHERE added_ticker IS NOT NULL
    UNION ALL
    SELECT removed_ticker, CAST(NULL AS DATE), effective_date FROM in_window WHERE removed_ticker IS NOT NULL
),
companies AS (
    SELECT DISTINCT nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker FROM index_companies WHERE nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
),
universe AS (
    SELECT ticker FROM companies UNION SELECT ticker FROM bounds
)
SELECT s.date, u.ticker FROM sessions s, universe u
