-- All landed vendor answers in long form.
WITH deliveries AS (
    SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM vendor_bars
    UNION ALL
    SELECT request_id, b.ticker, date, b.open, b.high, b.low, b.close, b.volume, fetched_at
    FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
)
SELECT request_id, ticker, date, open, high, low, close, volume, fetched_at FROM deliveries
