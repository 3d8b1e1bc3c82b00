WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM final_cards)
),
signed AS (
    SELECT *, 1 AS sign FROM final_cards
    UNION ALL
    SELECT d.snapshot_date, f.* EXCLUDE (snapshot_date), -1 FROM days d JOIN final_cards f ON f.snapshot_date = d.previous_date
    UNION ALL
    SELECT d.snapshot_date, s.*, -1 FROM days d JOIN served_cards s ON d.previous_date IS NULL
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS delta FROM signed GROUP BY ALL HAVING delta <> 0
