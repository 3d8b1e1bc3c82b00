SELECT run_id, url, fetched_at::DATE AS fetch_date,
       CASE WHEN problem IS NULL THEN 'landed' ELSE 'quarantined' END AS outcome, card_count
FROM responses
