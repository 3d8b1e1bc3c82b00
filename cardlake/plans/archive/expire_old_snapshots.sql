SELECT feed, snapshot_date, latest - snapshot_date >= 7 AND snapshot_date < feed_latest AS is_expired,
       page_count AS pages_before, CASE WHEN is_expired THEN 0 ELSE page_count END AS pages_after
FROM snapshots
