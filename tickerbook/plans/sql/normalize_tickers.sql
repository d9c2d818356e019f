-- Every raw ticker spelling per source with its forms.
WITH raw AS (
    SELECT DISTINCT source, raw FROM (
        SELECT 'companies' AS source, symbol AS raw FROM index_companies
        UNION ALL SELECT 'changes', added_ticker FROM index_changes
        UNION ALL SELECT 'changes', removed_ticker FROM index_changes
        UNION ALL SELECT 'prices', ticker FROM price_history
        UNION ALL SELECT 'vendor', ticker FROM vendor_bars
    ) WHERE raw IS NOT NULL
), forms AS (
    SELECT source, raw, nullif(replace(regexp_replace(raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, nullif(regexp_replace(regexp_replace(raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([^.]*)\.', '\1'), '') AS compact FROM raw
), counts AS (
    SELECT ticker, count(*) AS spellings FROM (SELECT DISTINCT ticker, raw FROM forms) GROUP BY ticker
)
SELECT f.source, f.raw, f.ticker, f.compact, c.spellings FROM forms f LEFT JOIN counts c ON c.ticker IS NOT DISTINCT FROM f.ticker
