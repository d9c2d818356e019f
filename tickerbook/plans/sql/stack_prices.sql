-- Wide vendor panels as long rows.
SELECT request_id, b.ticker AS ticker, date, b.open AS open, b.high AS high, b.low AS low, b.close AS close, b.volume AS volume, fetched_at
FROM (SELECT request_id, fetched_at, date, unnest(bars) AS b FROM vendor_panels)
