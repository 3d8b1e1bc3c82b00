SELECT run_id, url, page, status, problem AS reason, feed, run_date,
       count(*) OVER (PARTITION BY run_id) AS run_failures
FROM responses LEFT JOIN fetch_runs USING (run_id)
WHERE problem IS NOT NULL
