WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY visitor_id ORDER BY requested_at) + INTERVAL 30 MINUTE AS after_gap
    FROM requests WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY visitor_id ORDER BY requested_at) AS session_no FROM marked
)
SELECT visitor_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS request_count,
       count(*) FILTER (typed IS NULL) AS list_count,
       first(typed ORDER BY requested_at DESC, request_id DESC) FILTER (typed IS NOT NULL) AS last_term
FROM numbered GROUP BY visitor_id, session_no
