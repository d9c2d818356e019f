-- First and last stored date per ticker as stored.
SELECT ticker, min(date) AS stock_start_date, max(date) AS stock_end_date FROM price_history GROUP BY ticker
