WITH RECURSIVE capped AS (
    SELECT run_id, 1 AS fetch_no, start_url AS url FROM fetch_runs
    UNION ALL
    SELECT run_id, fetch_no + 1, next_url
    FROM capped JOIN responses USING (run_id, url)
    WHERE fetch_no < 11 AND next_url IS NOT NULL
)
SELECT run_id, fetch_no, url, next_url, card_count
FROM capped LEFT JOIN responses USING (run_id, url)
QUALIFY bool_and(card_count IS NOT NULL) OVER (PARTITION BY run_id)
