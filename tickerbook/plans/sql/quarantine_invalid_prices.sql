-- Stored price rows breaking the store rules, with the first rule broken.
WITH typed AS (
    SELECT id, ticker AS raw_ticker, nullif(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS ticker, date, open AS raw_open,
        CASE WHEN (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open, CASE WHEN (isnan(high) OR CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high, CASE WHEN (isnan(low) OR CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low, CASE WHEN (isnan(close) OR CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close, volume
    FROM price_history
), kept AS (
    SELECT id FROM (
        SELECT id, row_number() OVER (PARTITION BY ticker, date ORDER BY open ASC NULLS LAST, high ASC NULLS LAST,
            low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST, id) AS rn
        FROM typed WHERE ticker IS NOT NULL AND date IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM (
    SELECT id, raw_ticker AS ticker, date,
        CASE WHEN ticker IS NULL OR date IS NULL THEN 'null_key'
             WHEN length(ticker) > 10 THEN 'ticker_too_long'
             WHEN NOT (raw_open IS NOT NULL AND NOT (isnan(raw_open) OR CAST(raw_open AS VARCHAR) ILIKE '%nan')) THEN 'no_open'
             WHEN id NOT IN (SELECT id FROM kept) THEN 'duplicate_key' END AS reason
    FROM typed
) WHERE reason IS NOT NULL
