-- Current vendor bars whose key is not stored yet.
WITH deliveries AS (
    SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM vendor_bars
    UNION ALL
    SELECT request_id, b.ticker, date, b.open, b.high, b.low, b.close, b.volume, fetched_at
    FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
),
latest_raw AS (
    SELECT ticker, date, open, high, low, close, volume, request_id, fetched_at FROM (
        SELECT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, date, open, high, low, close, volume, request_id, fetched_at,
            row_number() OVER (PARTITION BY nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), ''), date
                ORDER BY fetched_at DESC, request_id DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                         close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
        FROM deliveries WHERE (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan')) AND nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
    ) WHERE rn = 1
),
latest AS (
    SELECT ticker, date, CASE WHEN (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open, CASE WHEN (isnan(high) OR CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high, CASE WHEN (isnan(low) OR CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low, CASE WHEN (isnan(close) OR CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close,
        CASE WHEN (isnan(volume) OR CAST(volume AS VARCHAR) ILIKE '%nan') THEN NULL ELSE volume END AS volume, request_id, fetched_at FROM latest_raw
)
SELECT v.ticker, v.date, v.open, v.high, v.low, v.close, CAST(round(v.volume) AS BIGINT) AS volume
FROM latest v
WHERE length(v.ticker) <= 10
  AND NOT EXISTS (SELECT 1 FROM price_history p WHERE nullif(replace(regexp_replace(p.ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') = v.ticker AND p.date = v.date)
