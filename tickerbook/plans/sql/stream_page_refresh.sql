-- Final refresh marker per url.
SELECT url, max(last_modified) AS last_modified FROM (
    SELECT url, last_modified FROM refresh_state
    UNION ALL
    SELECT url, last_modified FROM page_snapshots WHERE status = 200 AND html IS NOT NULL AND last_modified IS NOT NULL
) GROUP BY url
