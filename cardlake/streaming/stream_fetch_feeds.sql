SELECT run_id, hop AS fetch_no, feed, run_date, url,
       CASE WHEN page IS NULL THEN 'no_answer' ELSE coalesce(problem, 'ok') END AS outcome, status, link, body
FROM steps JOIN fetch_runs USING (run_id) LEFT JOIN responses USING (run_id, url)
