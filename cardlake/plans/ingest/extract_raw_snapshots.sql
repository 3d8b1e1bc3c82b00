SELECT feed, run_date, hop AS fetch_no, run_id, url, card_count,
       regexp_replace(body, '[\r\n]', ' ', 'g') AS page_json
FROM visits
JOIN (
    SELECT * FROM good_runs
    QUALIFY row_number() OVER (PARTITION BY feed, run_date ORDER BY started_at DESC, run_id DESC) = 1
) USING (run_id)
