-- Tickers where the constituents and the change log disagree.
WITH clean_changes_dash AS (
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
companies AS (
    SELECT DISTINCT nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker FROM index_companies WHERE nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
)
, all_events AS (
    SELECT DISTINCT added_ticker AS ticker, effective_date AS date, 1 AS is_added FROM clean_changes_dash WHERE added_ticker IS NOT NULL
    UNION
    SELECT DISTINCT removed_ticker, effective_date, 0 FROM clean_changes_dash WHERE removed_ticker IS NOT NULL
), last_event AS (
    SELECT ticker, date, is_added FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, is_added DESC) AS rn FROM all_events
    ) WHERE rn = 1
)
SELECT l.ticker,
    CASE WHEN c.ticker IS NOT NULL THEN 'removed_but_listed' ELSE 'added_but_unlisted' END AS issue,
    l.date AS last_event_date
FROM last_event l LEFT JOIN companies c ON c.ticker = l.ticker
WHERE (c.ticker IS NOT NULL AND l.is_added = 0) OR (c.ticker IS NULL AND l.is_added = 1)
