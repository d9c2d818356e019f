-- Per request: asked, answered rows, usable keys, tickers served.
WITH deliveries AS (
    SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM vendor_bars
    UNION ALL
    SELECT request_id, b.ticker, date, b.open, b.high, b.low, b.close, b.volume, fetched_at
    FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
)
SELECT r.request_id, CAST(len(list_distinct(r.tickers)) AS INTEGER) AS asked, coalesce(a.rows, 0) AS rows,
    coalesce(u.usable_rows, 0) AS usable_rows, coalesce(u.served, 0) AS served, coalesce(a.rows, 0) > 0 AS answered
FROM fetch_requests r
LEFT JOIN (SELECT request_id, count(*) AS rows FROM deliveries GROUP BY request_id) a ON a.request_id = r.request_id
LEFT JOIN (
    SELECT request_id, count(*) AS usable_rows, count(DISTINCT ticker) AS served
    FROM (SELECT DISTINCT request_id, ticker, date FROM deliveries WHERE (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan'))) GROUP BY request_id
) u ON u.request_id = r.request_id
