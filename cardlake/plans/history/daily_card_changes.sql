WITH listed AS (
    SELECT feed, snapshot_no, id, name, (name, type, manacost, subtypes, text, artist, rarity, imageurl) AS content
    FROM raw_cards JOIN snapshots USING (feed, snapshot_date)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, snapshot_date, id ORDER BY page_id DESC, position DESC) = 1
),
differing AS (
    SELECT feed, snapshot_no, id,
           CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN n.content IS NULL THEN o.name ELSE n.name END AS name
    FROM listed n FULL JOIN (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM listed) o USING (feed, snapshot_no, id)
    WHERE n.content IS DISTINCT FROM o.content
)
SELECT d.feed, n.snapshot_date, id, o.snapshot_date AS previous_date, change, name
FROM differing d
JOIN snapshots n ON n.feed = d.feed AND n.snapshot_no = d.snapshot_no
JOIN snapshots o ON o.feed = d.feed AND o.snapshot_no = d.snapshot_no - 1
