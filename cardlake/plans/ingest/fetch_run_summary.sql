SELECT run_id, feed, run_date,
       CASE WHEN max(ending) IN ('missing', 'failed') THEN 'failed'
            WHEN row_number() OVER (
                PARTITION BY feed, run_date, max(ending) IN ('missing', 'failed') ORDER BY started_at DESC, run_id DESC
            ) = 1 THEN 'stored'
            ELSE 'outdone' END AS outcome,
       max(ending) AS ending, count(*) AS fetch_count, coalesce(sum(card_count), 0)::BIGINT AS card_count,
       arg_max(url, hop) AS last_url
FROM fetch_runs JOIN visits USING (run_id)
GROUP BY run_id, feed, run_date, started_at
