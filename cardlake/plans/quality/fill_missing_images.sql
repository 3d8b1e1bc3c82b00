WITH images AS (SELECT DISTINCT id, name, snapshot_date, imageurl FROM raw_cards WHERE imageurl <> ''),
offers AS (
    SELECT c.*,
           (SELECT imageurl FROM images i WHERE i.id = c.id AND i.snapshot_date <= c.snapshot_date
            ORDER BY snapshot_date DESC, imageurl LIMIT 1) AS by_id,
           (SELECT min(imageurl) FROM images i
            WHERE i.name = c.name AND i.name <> '' AND i.snapshot_date = c.snapshot_date) AS by_name
    FROM raw_cards c WHERE coalesce(imageurl, '') = ''
)
SELECT page_id, position, snapshot_date, id, name, coalesce(by_id, by_name) AS imageurl,
       CASE WHEN by_id IS NOT NULL THEN 'same_id' WHEN by_name IS NOT NULL THEN 'same_name' ELSE 'none' END AS source
FROM offers
