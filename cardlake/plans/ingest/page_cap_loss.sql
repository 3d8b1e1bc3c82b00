WITH pages AS (
    SELECT run_id, count(*) FILTER (page <= 11) AS pages_within, count(*) FILTER (page > 11) AS pages_beyond
    FROM responses WHERE problem IS NULL GROUP BY run_id
),
ids AS (
    SELECT run_id, card ->> 'id' AS id, min(page) AS first_page
    FROM response_cards WHERE json_type(card, '$.id') = 'VARCHAR' GROUP BY ALL
)
SELECT run_id, pages_within, pages_beyond,
       count(*) FILTER (first_page <= 11) AS ids_within, count(*) FILTER (first_page > 11) AS ids_lost,
       ids_lost / nullif(ids_within + ids_lost, 0) AS lost_share
FROM pages LEFT JOIN ids USING (run_id)
GROUP BY run_id, pages_within, pages_beyond
