WITH announced AS (
    SELECT run_id, max(try_cast(regexp_extract(target, '[?&]page=(\d+)([&#]|$)', 1) AS BIGINT)) AS last_page
    FROM link_entries WHERE rel = 'last' GROUP BY run_id
)
SELECT run_id, count(DISTINCT page) FILTER (page >= 1) AS received_pages,
       greatest(1, max(page), max(last_page)) AS expected_pages, count(problem) AS failed_responses,
       CASE WHEN failed_responses > 0 THEN 'failed' WHEN received_pages = expected_pages THEN 'complete' ELSE 'waiting' END AS state,
       max(fetched_at) AS last_fetched_at
FROM responses LEFT JOIN announced USING (run_id) GROUP BY run_id
