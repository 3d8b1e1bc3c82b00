WITH present AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY feed, id ORDER BY snapshot_no) AS stretch
    FROM (SELECT DISTINCT feed, snapshot_date, id FROM raw_cards WHERE id IS NOT NULL)
    JOIN snapshots USING (feed, snapshot_date)
)
SELECT feed, id, (row_number() OVER (PARTITION BY feed, id ORDER BY min(snapshot_date)))::INT AS span_no,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshot_count,
       bool_or(snapshot_date = feed_latest) AS is_open
FROM present GROUP BY feed, id, stretch
