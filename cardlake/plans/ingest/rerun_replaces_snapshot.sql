WITH winners AS (
    SELECT feed, run_date AS snapshot_date, run_id, page_count, card_count
    FROM fetch_runs
    JOIN (
        SELECT run_id, count(*) AS page_count, sum(card_count) AS card_count
        FROM responses GROUP BY run_id HAVING count(problem) = 0
    ) USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY feed, run_date ORDER BY started_at DESC, run_id DESC) = 1
),
existing AS (
    SELECT feed, snapshot_date, count(*) AS page_count, coalesce(sum(len(cards)), 0) AS card_count
    FROM raw_pages GROUP BY ALL
)
SELECT feed, snapshot_date, run_id,
       CASE WHEN run_id IS NULL THEN 'kept' WHEN e.page_count IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(w.page_count, e.page_count) AS page_count,
       coalesce(w.card_count, e.card_count)::BIGINT AS card_count
FROM existing e FULL JOIN winners w USING (feed, snapshot_date)
