-- Tickers breaking the alternation.
WITH audit_events AS (
    SELECT date, 'added' AS action, nullif(regexp_replace(added_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS ticker
    FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS date, added_ticker FROM index_changes) WHERE date IS NOT NULL
    UNION ALL
    SELECT date, 'removed', nullif(regexp_replace(removed_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '')
    FROM (SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS date, removed_ticker FROM index_changes) WHERE date IS NOT NULL
),
validated AS (
    SELECT ticker, date, action,
        coalesce(action <> lead(action) OVER (PARTITION BY ticker ORDER BY date, CASE WHEN action = 'removed' THEN 0 ELSE 1 END), true) AS validate
    FROM (SELECT DISTINCT ticker, date, action FROM audit_events WHERE ticker IS NOT NULL)
),
anomalous AS (SELECT DISTINCT ticker FROM validated WHERE NOT validate)
SELECT ticker FROM anomalous
