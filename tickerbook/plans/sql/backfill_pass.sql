-- One backfill pass: bars written and sessions left per range.
WITH sessions AS (
    SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS session_no
    FROM range(DATE '2022-01-06', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
    WHERE dayofweek(d) BETWEEN 1 AND 5
      AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM exchange_holidays)
),
first_session AS (SELECT min(date) AS d FROM sessions),
clean_changes_dash AS (
    SELECT effective_date, added_ticker, added_security, removed_ticker, removed_security, reason FROM (
        SELECT *, row_number() OVER (
            PARTITION BY effective_date, added_ticker, removed_ticker
            ORDER BY added_security ASC NULLS LAST, removed_security ASC NULLS LAST, reason ASC NULLS LAST) AS rn
        FROM (
            SELECT CASE WHEN regexp_matches(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$') THEN try_strptime(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 3) || '-' || CAST(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 1))) AS VARCHAR) || '-' || regexp_extract(regexp_replace(regexp_replace(effective_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'), '^(?i)(january|february|march|april|may|june|july|august|september|october|november|december) ([0-9]{1,2}), ([0-9]{4})$', 2), '%Y-%m-%d')::DATE END AS effective_date,
                nullif(replace(regexp_replace(added_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS added_ticker,
                regexp_replace(added_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS added_security,
                nullif(replace(regexp_replace(removed_ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS removed_ticker,
                regexp_replace(removed_security, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS removed_security,
                regexp_replace(reason, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS reason
            FROM index_changes
        ) WHERE effective_date IS NOT NULL
    ) WHERE rn = 1
),
in_window AS (
    SELECT * FROM clean_changes_dash WHERE effective_date >= (SELECT d FROM first_session)
),
bounds AS (
    SELECT added_ticker AS ticker, effective_date AS added_date, CAST(NULL AS DATE) AS removed_date FROM in_window WHERE added_ticker IS NOT NULL
    UNION ALL
    SELECT removed_ticker, CAST(NULL AS DATE), effective_date FROM in_window WHERE removed_ticker IS NOT NULL
),
events AS (
    SELECT DISTINCT ticker, coalesce(added_date, removed_date) AS date,
        CASE WHEN added_date IS NOT NULL THEN 'added' ELSE 'removed' END AS action
    FROM bounds
),
sequenced AS (
    SELECT *,
        lead(date) OVER (PARTITION BY ticker ORDER BY date, CASE WHEN action = 'removed' THEN 0 ELSE 1 END) AS next_date,
        row_number() OVER (PARTITION BY ticker ORDER BY date, CASE WHEN action = 'removed' THEN 0 ELSE 1 END) AS event_no
    FROM events
),
companies AS (
    SELECT DISTINCT nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker FROM index_companies WHERE nullif(replace(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
),
intervals AS (
    SELECT ticker, date AS valid_from, coalesce(next_date, DATE '2027-01-01') AS valid_to FROM sequenced WHERE action = 'added'
    UNION ALL
    SELECT ticker, (SELECT d FROM first_session), date FROM sequenced WHERE action = 'removed' AND event_no = 1
    UNION ALL
    SELECT ticker, (SELECT d FROM first_session), DATE '2027-01-01' FROM companies
    WHERE ticker NOT IN (SELECT ticker FROM events)
),
timeline AS (
    SELECT DISTINCT s.date, i.ticker, s.session_no FROM intervals i JOIN sessions s ON s.date >= i.valid_from AND s.date < i.valid_to
),
present AS (
    SELECT DISTINCT nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') AS ticker, date FROM price_history
    WHERE (open IS NOT NULL AND NOT (isnan(open) OR CAST(open AS VARCHAR) ILIKE '%nan')) AND date IS NOT NULL AND nullif(replace(regexp_replace(ticker, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '.', '-'), '') IS NOT NULL
),
missing AS (
    SELECT t.ticker, t.date, t.session_no FROM timeline t
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.ticker = t.ticker AND p.date = t.date)
),
diffed AS (
    SELECT ticker, date, session_no, CAST(date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS date_diff FROM missing
),
islands AS (
    SELECT ticker, date, session_no, date_diff,
        CAST(1 + sum(CASE WHEN date_diff > 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS island
    FROM diffed
),
ranges AS (
    SELECT ticker, min(date) AS first_missing_date, max(date) AS last_missing_date, count(DISTINCT date) AS missing_count
    FROM islands GROUP BY ticker, island HAVING count(DISTINCT date) >= 2
),
deliveries AS (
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
SELECT r.ticker, strftime(r.first_missing_date, '%Y-%m-%d') AS first_missing_date, strftime(r.last_missing_date, '%Y-%m-%d') AS last_missing_date,
    count(l.date) AS rows_written, r.missing_count - count(l.date) AS still_missing
FROM ranges r LEFT JOIN latest l ON l.ticker = r.ticker AND l.date BETWEEN r.first_missing_date AND r.last_missing_date
GROUP BY r.ticker, r.first_missing_date, r.last_missing_date, r.missing_count
