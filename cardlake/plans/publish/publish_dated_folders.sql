WITH days AS (SELECT snapshot_date, count(*) AS pages FROM raw_pages GROUP BY snapshot_date)
SELECT 'raw' AS layer, snapshot_date, strftime(snapshot_date, 'raw/%Y/%m/%d/cards_%Y-%m-%d.json') AS folder,
       pages AS row_count, count(position) AS card_count, coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM days LEFT JOIN raw_cards USING (snapshot_date) GROUP BY snapshot_date, pages
UNION ALL
SELECT 'final', snapshot_date, strftime(snapshot_date, 'final/%Y/%m/%d'),
       count(position), count(position), coalesce(sum(length(text)), 0)::BIGINT
FROM days LEFT JOIN cleaned USING (snapshot_date) GROUP BY snapshot_date
