WITH expected AS (
    SELECT f.run_id,
           unnest(generate_series(1, greatest(1, try_cast(regexp_extract(last_url, '[?&]page=(\d+)([&#]|$)', 1) AS INT))))::INT AS page
    FROM fetch_runs f LEFT JOIN responses r ON r.run_id = f.run_id AND r.url = f.start_url
),
answers AS (
    SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY url) = 1
)
SELECT run_id, page,
       CASE WHEN url IS NULL THEN 'missing' WHEN problem IS NULL THEN 'ok' ELSE 'failed' END AS outcome, card_count
FROM expected LEFT JOIN answers USING (run_id, page)
