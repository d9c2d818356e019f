-- Per url, the newest response later than the stored marker.
SELECT url, page_id, fetched_at, last_modified FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.url ORDER BY p.last_modified DESC, p.fetched_at DESC, p.page_id DESC) AS rn
    FROM page_snapshots p LEFT JOIN refresh_state r ON r.url = p.url
    WHERE p.status = 200 AND p.html IS NOT NULL AND p.last_modified IS NOT NULL
      AND (r.last_modified IS NULL OR p.last_modified > r.last_modified)
) WHERE rn = 1
