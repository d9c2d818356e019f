-- Long-form change dates parsed, with a validity flag.
SELECT id, effective_date, CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS date, coalesce(CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END IS NOT NULL, false) AS valid FROM index_changes
