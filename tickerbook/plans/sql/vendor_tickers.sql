-- Constituents with a date added, vendor spelling.
SELECT DISTINCT replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-') AS ticker FROM index_companies WHERE date_added IS NOT NULL
