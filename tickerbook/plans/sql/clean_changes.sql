-- Cleaned change log, stripped spelling.
SELECT effective_date, added_ticker, added_security, removed_ticker, removed_security, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY effective_date, added_ticker, removed_ticker
        ORDER BY added_security ASC NULLS LAST, removed_security ASC NULLS LAST, reason ASC NULLS LAST) AS rn
    FROM (
        SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS effective_date, nullif(regexp_replace(added_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS added_ticker,
            regexp_replace(added_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS added_security, nullif(regexp_replace(removed_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS removed_ticker,
            regexp_replace(removed_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS removed_security, regexp_replace(reason, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS reason
        FROM index_changes
    ) WHERE effective_date IS NOT NULL
) WHERE rn = 1
