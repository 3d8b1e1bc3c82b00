SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS response_count,
       count(*) FILTER (status IS NULL) AS timeout_count, count(*) FILTER (status = 429) AS throttled_count,
       count(*) FILTER (status >= 400) AS error_count, avg(elapsed_ms) FILTER (status IS NOT NULL) AS mean_ms,
       max(elapsed_ms) FILTER (status IS NOT NULL) AS max_ms
FROM responses GROUP BY window_start
