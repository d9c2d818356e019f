-- The stored price table as stored.
SELECT id, ticker, date, open, high, low, close, volume, created_at FROM price_history
