-- Stored bars merged with the current bar of vendor_bars alone.
WITH clean_prices_dash AS (
    SELECT ticker, date, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date
            ORDER BY open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
        FROM (
            SELECT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, date, CASE WHEN (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open, CASE WHEN (isnan(high) OR CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high, CASE WHEN (isnan(low) OR CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
                CASE WHEN (isnan(close) OR CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close, CAST(volume AS BIGINT) AS volume
            FROM price_history
        ) WHERE ticker IS NOT NULL AND date IS NOT NULL
    ) WHERE rn = 1
),
vendor_latest AS (
    SELECT ticker, date, CASE WHEN (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open, CASE WHEN (isnan(high) OR CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high, CASE WHEN (isnan(low) OR CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low, CASE WHEN (isnan(close) OR CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close,
        CASE WHEN (isnan(volume) OR CAST(volume AS VARCHAR) ILIKE '%nan') THEN NULL ELSE volume END AS volume FROM (
        SELECT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, date, open, high, low, close, volume,
            row_number() OVER (PARTITION BY nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), ''), date
                ORDER BY fetched_at DESC, request_id DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                         close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM vendor_bars WHERE (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan')) AND nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
    ) WHERE rn = 1
)
SELECT coalesce(s.ticker, v.ticker) AS ticker, coalesce(s.date, v.date) AS date,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN v.open ELSE s.open END AS open,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN v.high ELSE s.high END AS high,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN v.low ELSE s.low END AS low,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN v.close ELSE s.close END AS close,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN CAST(round(v.volume) AS BIGINT) ELSE s.volume END AS volume,
    CASE WHEN s.open IS NULL AND v.ticker IS NOT NULL THEN 'vendor' ELSE 'stored' END AS source
FROM clean_prices_dash s FULL OUTER JOIN vendor_latest v ON s.ticker = v.ticker AND s.date = v.date
