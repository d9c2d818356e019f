-- Cleaned daily bars, one per stripped ticker and day.
SELECT ticker, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
        ORDER BY open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST, close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
    FROM (
        SELECT nullif(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS ticker, date, CASE WHEN (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open, CASE WHEN (isnan(high) OR CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high, CASE WHEN (isnan(low) OR CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
            CASE WHEN (isnan(close) OR CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close, CAST(volume AS BIGINT) AS volume
        FROM price_history
    ) WHERE ticker IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
