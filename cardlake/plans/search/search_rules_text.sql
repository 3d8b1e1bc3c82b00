WITH queries AS (
    SELECT DISTINCT list_sort(list_distinct(regexp_extract_all(lower(term), '[\pL\p{Nd}]+'))) AS words FROM search_requests
),
postings AS (
    SELECT name, text, word, count(*) AS uses
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}]+')) AS word
        FROM (SELECT DISTINCT name, text FROM served_cards WHERE name IS NOT NULL)
    )
    GROUP BY ALL
),
matching AS (
    SELECT array_to_string(words, ' ') AS word_query, name, sum(uses) AS score
    FROM (SELECT words, unnest(words) AS word FROM queries) JOIN postings USING (word)
    GROUP BY words, name, text HAVING count(*) = len(words)
)
SELECT word_query, (row_number() OVER (PARTITION BY word_query ORDER BY max(score) DESC, name))::INT AS hit_no,
       name, max(score)::BIGINT AS score
FROM matching GROUP BY word_query, name
QUALIFY hit_no <= 102
