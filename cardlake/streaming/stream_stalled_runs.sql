WITH waits AS (
    SELECT run_id, start_url AS url, started_at + INTERVAL 10 SECOND AS deadline FROM fetch_runs
    UNION ALL
    SELECT run_id, next_url, fetched_at + INTERVAL 10 SECOND FROM responses WHERE problem IS NULL AND next_url IS NOT NULL
),
first_missed AS (
    SELECT run_id, deadline, url
    FROM waits LEFT JOIN responses USING (run_id, url)
    WHERE status IS NULL OR fetched_at > deadline
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY deadline, url) = 1
)
SELECT run_id, feed, url IS NOT NULL AS is_stalled, deadline AS stalled_at, url AS awaited_url
FROM fetch_runs LEFT JOIN first_missed USING (run_id)
