-- Coverage status per stored ticker.
WITH coverage AS (
    SELECT ticker, start_date, end_date, stock_start_date, stock_end_date,
        CASE
            WHEN stock_start_date > start_date AND stock_end_date < end_date THEN 'Missing start and end dates'
            WHEN stock_start_date > start_date THEN 'Missing start dates'
            WHEN stock_end_date < end_date THEN 'Missing end dates'
            ELSE 'No missing dates'
        END AS missing_dates_status
    FROM (
        SELECT ticker, (SELECT min(date) FROM price_history) AS start_date, (SELECT max(date) FROM price_history) AS end_date,
            min(date) AS stock_start_date, max(date) AS stock_end_date
        FROM price_history GROUP BY ticker
    )
)
SELECT ticker, start_date, end_date, stock_start_date, stock_end_date, missing_dates_status FROM coverage
