WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, requested_at) - to_hours(back) AS window_start, lower(term) AS term,
           count(*) AS request_count
    FROM searches, (VALUES (0), (6), (12), (18)) AS steps_back(back) GROUP BY ALL
)
SELECT c.window_start, (row_number() OVER (PARTITION BY c.window_start ORDER BY c.request_count DESC, c.term))::INT AS term_rank,
       c.term, c.request_count, coalesce(p.request_count, 0) AS previous_count
FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.window_start = c.window_start - INTERVAL 24 HOUR
QUALIFY term_rank <= 10
