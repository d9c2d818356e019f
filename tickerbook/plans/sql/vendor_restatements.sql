-- Keys delivered with different values.
WITH deliveries AS (
    SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM vendor_bars
    UNION ALL
    SELECT request_id, b.ticker, date, b.open, b.high, b.low, b.close, b.volume, fetched_at
    FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
)
SELECT * FROM (
    SELECT ticker, date, count(DISTINCT request_id) AS deliveries, count(DISTINCT (open, high, low, close, volume)) AS versions,
        min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, max(close) - min(close) AS close_spread
    FROM (SELECT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, * EXCLUDE (ticker) FROM deliveries WHERE (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan')))
    WHERE ticker IS NOT NULL
    GROUP BY ticker, date
) WHERE versions >= 2
