-- First and last date of the stored price table.
SELECT min(date) AS start_date, max(date) AS end_date FROM price_history
