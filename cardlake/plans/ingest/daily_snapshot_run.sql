WITH fetched AS (
    SELECT run_id,
           coalesce(card ->> 'name', '') AS name,
           coalesce(array_to_string(json_extract_string(card, '$.subtypes[*]'), ', '), '') AS subtypes,
           coalesce(card ->> 'text', '') AS text,
           coalesce(card ->> 'artist', '') AS artist,
           coalesce(card ->> 'rarity', '') AS rarity,
           card ->> 'imageUrl' AS imageurl
    FROM response_cards SEMI JOIN visits USING (run_id, url)
    WHERE (card ->> 'imageUrl') <> ''
),
too_wide AS (
    SELECT run_id FROM fetched
    WHERE length(rtrim(rarity, ' ')) > 50
       OR greatest(length(rtrim(name, ' ')), length(rtrim(subtypes, ' ')), length(rtrim(artist, ' ')),
                   length(rtrim(imageurl, ' '))) > 255
),
served AS (
    SELECT * FROM good_runs ANTI JOIN too_wide USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT feed, run_date, left(name, 255) AS name, left(subtypes, 255) AS subtypes, text,
       left(artist, 255) AS artist, left(rarity, 50) AS rarity, left(imageurl, 255) AS imageurl
FROM fetched JOIN served USING (run_id)
