WITH RECURSIVE measured AS (
    SELECT feed, snapshot_date,
           greatest(length(rtrim(name, ' ')), length(rtrim(subtypes, ' ')), length(rtrim(artist, ' ')),
                    length(rtrim(imageurl, ' '))) > 255 OR length(rtrim(rarity, ' ')) > 50 AS wide,
           [name[:255], subtypes[:255], text, artist[:255], rarity[:50], imageurl[:255]] AS content
    FROM cleaned
),
sizes AS (
    SELECT feed, snapshot_date, snapshot_no, count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
           coalesce(bool_or(wide), false) AS wide
    FROM snapshots LEFT JOIN measured USING (feed, snapshot_date) GROUP BY ALL
),
fitting AS (SELECT DISTINCT feed, snapshot_date, content FROM measured WHERE NOT wide),
common AS (
    SELECT feed, a.snapshot_date AS served_date, b.snapshot_date, count(*) AS shared
    FROM fitting a JOIN fitting b USING (feed, content) GROUP BY ALL
),
walk AS (
    SELECT DISTINCT feed, 0::BIGINT AS snapshot_no, NULL::DATE AS snapshot_date, 0::BIGINT AS row_count,
           NULL::DOUBLE AS retained_share, '' AS decision, NULL::DATE AS served_date, 0::BIGINT AS served_rows,
           0::BIGINT AS served_distinct, 0 AS held
    FROM sizes
    UNION ALL
    SELECT s.feed, s.snapshot_no, s.snapshot_date, s.row_count, coalesce(c.shared, 0) / nullif(w.served_distinct, 0) AS part,
           CASE WHEN s.wide THEN 'too_wide' WHEN part < 0.5 AND w.held < 2 THEN 'held' ELSE 'published' END AS verdict,
           if(verdict = 'published', s.snapshot_date, w.served_date), if(verdict = 'published', s.row_count, w.served_rows),
           if(verdict = 'published', s.distinct_rows, w.served_distinct), if(verdict = 'held', w.held + 1, 0)
    FROM walk w
    JOIN sizes s ON s.feed = w.feed AND s.snapshot_no = w.snapshot_no + 1
    LEFT JOIN common c ON c.feed = s.feed AND c.served_date = w.served_date AND c.snapshot_date = s.snapshot_date
)
SELECT feed, snapshot_date, row_count, retained_share, decision, served_date, served_rows FROM walk WHERE snapshot_no > 0
