-- Vendor traffic per ticker.
WITH deliveries AS (
    SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM vendor_bars
    UNION ALL
    SELECT request_id, b.ticker, date, b.open, b.high, b.low, b.close, b.volume, fetched_at
    FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
)
SELECT ticker, count(*) AS rows, count(DISTINCT date) AS dates, count(DISTINCT CASE WHEN (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan')) THEN date END) AS usable_dates,
    count(DISTINCT request_id) AS requests, count(*) / count(DISTINCT date) AS repeat_ratio
FROM (SELECT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, * EXCLUDE (ticker) FROM deliveries)
GROUP BY ticker
