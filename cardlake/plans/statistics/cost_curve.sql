WITH costs AS (
    SELECT feed, list_sum([
               CASE WHEN regexp_full_match(symbol, '[0-9]{1,9}') THEN symbol::BIGINT WHEN symbol = 'X' THEN 0 ELSE 1 END
               FOR symbol IN regexp_extract_all(manacost, '\{([^{}]+)\}', 1)
           ])::BIGINT AS total_cost
    FROM printings WHERE regexp_full_match(manacost, '(\{[^{}]+\})+')
)
SELECT feed, total_cost, count(*) AS card_count,
       sum(count(*)) OVER (PARTITION BY feed ORDER BY total_cost) / sum(count(*)) OVER (PARTITION BY feed) AS cumulative_share
FROM costs GROUP BY feed, total_cost
