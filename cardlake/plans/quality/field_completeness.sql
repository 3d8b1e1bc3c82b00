WITH joined AS (
    SELECT * REPLACE (CASE WHEN subtypes IS NOT NULL THEN coalesce(array_to_string(subtypes, ', '), '') END AS subtypes)
    FROM raw_cards
)
SELECT feed, snapshot_date, field, count(*) AS card_count, count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT nullif(value, '')) AS distinct_count,
       max(length(value))::INT AS max_length, bool_and(coalesce(value, '') = '') AS all_missing
FROM joined
UNPIVOT INCLUDE NULLS (value FOR field IN (id, name, type, manacost, subtypes, text, artist, rarity, imageurl))
GROUP BY feed, snapshot_date, field
