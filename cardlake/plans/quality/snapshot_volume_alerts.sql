WITH volumes AS (
    SELECT feed, snapshot_date, count(imageurl) AS kept_cards
    FROM snapshots LEFT JOIN cleaned USING (feed, snapshot_date) GROUP BY ALL
),
judged AS (
    SELECT *, CASE WHEN count(*) OVER recent >= 3 THEN median(kept_cards::DOUBLE) OVER recent END AS baseline
    FROM volumes
    WINDOW recent AS (PARTITION BY feed ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN kept_cards < baseline / 2 THEN 'drop' WHEN kept_cards > baseline * 1.5 THEN 'surge' ELSE 'none' END AS alert
FROM judged
